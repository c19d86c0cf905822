-- Failed job runs per server and start hour, each run once.
WITH r AS (SELECT DISTINCT server, instance_id, run_date, run_time FROM job_history
           WHERE step_id = 0 AND run_status = 0 AND run_time IS NOT NULL),
h AS (SELECT server, date_trunc('hour', (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100))) AS hour_start FROM r)
SELECT server, hour_start, count(*) AS failures FROM h WHERE hour_start IS NOT NULL GROUP BY ALL
