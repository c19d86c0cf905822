-- Completed runs and min, mean, max duration per job in seconds.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_duration IS NOT NULL)
SELECT server, job_id, count(*) AS runs, min(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS min_seconds, max(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS max_seconds,
    avg(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS mean_seconds
FROM r GROUP BY server, job_id
