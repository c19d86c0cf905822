-- One line per server with jobs.
WITH o AS (
    SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_date IS NOT NULL AND run_time IS NOT NULL
), k AS (
    SELECT server, job_id, run_date, run_time, run_status,
        max(run_date) OVER (PARTITION BY server, job_id) AS md FROM o
), k2 AS (
    SELECT *, max(run_time) OVER (PARTITION BY server, job_id) AS mt FROM k WHERE run_date = md
), latest AS (SELECT * FROM k2 WHERE run_time = mt)
SELECT j.server, count(*) AS jobs, count(*) FILTER (WHERE j.enabled = 1) AS enabled_jobs,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM latest l WHERE l.server = j.server AND l.job_id = j.job_id AND l.run_status = 0)) AS last_failed,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.server = j.server AND l.job_id = j.job_id)) AS never_run,
    coalesce(max(st.n), 0) AS steps, coalesce(max(sc.n), 0) AS schedules
FROM jobs j
LEFT JOIN (SELECT s.server, count(*) AS n FROM job_steps s
           WHERE EXISTS (SELECT 1 FROM jobs x WHERE x.server = s.server AND x.job_id = s.job_id) GROUP BY s.server) st
  ON st.server = j.server
LEFT JOIN (SELECT server, count(*) AS n FROM schedules GROUP BY server) sc ON sc.server = j.server
GROUP BY j.server
