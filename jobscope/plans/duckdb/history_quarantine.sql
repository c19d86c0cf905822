-- Each distinct history row with the first quarantine reason, or ok.
WITH r AS (SELECT DISTINCT * FROM job_history)
SELECT server, instance_id, job_id,
    CASE WHEN run_date IS NULL OR run_date = 0 THEN 'no_date'
         WHEN run_time IS NULL THEN 'no_time'
         WHEN run_duration IS NULL THEN 'no_duration'
         WHEN try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) IS NULL THEN 'bad_date'
         WHEN NOT EXISTS (SELECT 1 FROM jobs j WHERE j.server = r.server AND j.job_id = r.job_id) THEN 'unknown_job'
         ELSE 'ok' END AS reason
FROM r
