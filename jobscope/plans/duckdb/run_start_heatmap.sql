-- Job runs per server, ISO weekday and start hour.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_time IS NOT NULL),
d AS (SELECT server, try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS day, run_time FROM r)
SELECT server, CAST(isodow(day) AS INTEGER) AS weekday, CAST(run_time // 10000 AS INTEGER) AS hour, count(*) AS runs
FROM d WHERE day IS NOT NULL GROUP BY ALL
