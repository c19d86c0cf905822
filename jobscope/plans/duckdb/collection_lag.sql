-- How late rows reach the store after the run ended, per server.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE run_time IS NOT NULL AND run_duration IS NOT NULL),
e AS (SELECT server, collected_at, (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100)) + to_seconds(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS run_end FROM r),
l AS (SELECT server, CAST(floor(epoch_us(collected_at - run_end) / 1000000.0) AS BIGINT) AS lag FROM e WHERE run_end IS NOT NULL)
SELECT server, count(*) AS rows, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 3600) AS late_rows
FROM l GROUP BY server
