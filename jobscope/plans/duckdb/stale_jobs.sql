-- Enabled jobs whose latest run is before 2026-03-24, dated 0, or missing.
WITH l AS (
    SELECT server, job_id, max(run_date) AS last_run_date FROM job_history
    WHERE step_id = 0 AND run_date IS NOT NULL AND run_time IS NOT NULL GROUP BY server, job_id
)
SELECT j.server, j.job_id, j.name AS job_name, l.last_run_date
FROM jobs j LEFT JOIN l ON l.server = j.server AND l.job_id = j.job_id
WHERE j.enabled = 1 AND (l.last_run_date IS NULL OR l.last_run_date = 0 OR l.last_run_date < 20260324)
