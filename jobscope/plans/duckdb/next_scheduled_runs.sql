-- Earliest planned next run of each enabled job over its links to enabled, existing schedules.
WITH planned AS (
    SELECT l.server, l.job_id, l.next_run_date, l.next_run_time
    FROM job_schedules l
    WHERE l.next_run_date > 0 AND l.next_run_time IS NOT NULL
      AND EXISTS (SELECT 1 FROM schedules s
                  WHERE s.server = l.server AND s.schedule_id = l.schedule_id AND s.enabled = 1)
), first_day AS (
    SELECT server, job_id, min(next_run_date) AS d, count(*) AS planned_links
    FROM planned GROUP BY server, job_id
), first_run AS (
    SELECT f.server, f.job_id, f.d, min(p.next_run_time) AS t, f.planned_links
    FROM first_day f
    JOIN planned p ON p.server = f.server AND p.job_id = f.job_id AND p.next_run_date = f.d
    GROUP BY f.server, f.job_id, f.d, f.planned_links
)
SELECT j.server, j.job_id, j.name AS job_name, r.d AS next_run_date, r.t AS next_run_time,
    printf('%04d/%02d/%02d', r.d // 10000, (r.d // 100) % 100, r.d % 100)
        || ' ' || printf('%02d:%02d:%02d', r.t // 10000, (r.t // 100) % 100, r.t % 100) AS next_run_at,
    coalesce(r.planned_links, 0) AS planned_links
FROM jobs j
LEFT JOIN first_run r ON r.server = j.server AND r.job_id = j.job_id
WHERE j.enabled = 1
