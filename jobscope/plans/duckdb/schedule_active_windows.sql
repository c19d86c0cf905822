-- Enabled schedules whose active dates exclude the latest run date in history, with enabled jobs linked.
WITH as_of AS (SELECT max(run_date) AS d FROM job_history WHERE run_date > 0),
idle AS (
    SELECT s.*, CASE WHEN s.active_end_date < a.d THEN 'ended'
                     WHEN s.active_start_date > a.d THEN 'not started' END AS window_state
    FROM schedules s, as_of a
    WHERE s.enabled = 1
), users AS (
    SELECT l.server, l.schedule_id, count(*) AS enabled_jobs
    FROM job_schedules l
    WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.server = l.server AND j.job_id = l.job_id AND j.enabled = 1)
    GROUP BY l.server, l.schedule_id
)
SELECT i.server, i.schedule_id, i.name AS schedule_name, i.active_start_date, i.active_end_date,
    i.window_state AS "window", coalesce(u.enabled_jobs, 0) AS enabled_jobs
FROM idle i
LEFT JOIN users u ON u.server = i.server AND u.schedule_id = i.schedule_id
WHERE i.window_state IS NOT NULL
