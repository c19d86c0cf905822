-- Steps that retried: retried runs, later successes and total retries.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id <> 0 AND retries_attempted > 0)
SELECT server, job_id, step_id, count(*) AS retried_runs,
    count(*) FILTER (WHERE run_status = 1) AS retried_succeeded,
    CAST(sum(retries_attempted) AS BIGINT) AS retries
FROM r GROUP BY server, job_id, step_id
