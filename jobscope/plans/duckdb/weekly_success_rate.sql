-- Runs and success share per job and ISO week.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0),
d AS (SELECT server, job_id, try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS day, run_status FROM r)
SELECT server, job_id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS runs,
    count(*) FILTER (WHERE run_status = 1) AS succeeded,
    count(*) FILTER (WHERE run_status = 1) / count(*) AS success_rate
FROM d WHERE day IS NOT NULL GROUP BY ALL
