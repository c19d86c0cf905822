-- Most runs in progress at one instant per server, and the first such instant.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_time IS NOT NULL AND run_duration IS NOT NULL),
i AS (SELECT server, (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100)) AS s, (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100)) + to_seconds(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)) AS e FROM r),
v AS (SELECT * FROM i WHERE s IS NOT NULL AND e > s),
c AS (SELECT a.server, a.s AS at, (SELECT count(*) FROM v b WHERE b.server = a.server AND b.s <= a.s AND b.e > a.s) AS n FROM v a),
m AS (SELECT server, max(n) AS peak FROM c GROUP BY server)
SELECT m.server, m.peak AS peak_runs, min(c.at) AS peak_at FROM m JOIN c ON c.server = m.server AND c.n = m.peak
GROUP BY m.server, m.peak
