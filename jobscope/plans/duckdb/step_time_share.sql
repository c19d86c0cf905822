-- Each step's share of its job's step execution time.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id <> 0 AND run_duration IS NOT NULL),
s AS (SELECT server, job_id, step_id, CAST(sum(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS BIGINT) AS seconds FROM r GROUP BY ALL)
SELECT server, job_id, step_id, seconds,
    CASE WHEN sum(seconds) OVER (PARTITION BY server, job_id) <> 0
         THEN seconds / sum(seconds) OVER (PARTITION BY server, job_id) END AS share
FROM s
