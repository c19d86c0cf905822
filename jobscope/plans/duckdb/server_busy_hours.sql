-- Seconds of job execution per server and clock hour.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_time IS NOT NULL AND run_duration IS NOT NULL),
i AS (SELECT server, (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100)) AS s, (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100)) + to_seconds(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS e FROM r),
v AS (SELECT * FROM i WHERE s IS NOT NULL AND e > s),
h AS (SELECT server, s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR)) AS hour_start FROM v),
p AS (SELECT server, hour_start,
             date_diff('second', greatest(s, hour_start), least(e, hour_start + INTERVAL 1 HOUR)) AS sec FROM h)
SELECT server, hour_start, CAST(sum(sec) AS BIGINT) AS busy_seconds FROM p WHERE sec > 0 GROUP BY ALL
