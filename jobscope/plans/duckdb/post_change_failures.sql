-- Failures before and after a job change made within the history period.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_time IS NOT NULL),
s AS (SELECT server, job_id, run_status, (CAST(try(make_date(CAST(run_date // 10000 AS BIGINT), CAST((run_date // 100) % 100 AS BIGINT), CAST(run_date % 100 AS BIGINT))) AS TIMESTAMP) + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100)) AS start FROM r),
v AS (SELECT * FROM s WHERE start IS NOT NULL),
b AS (SELECT min(start) AS lo, max(start) AS hi FROM v),
c AS (SELECT j.server, j.job_id, j.date_modified FROM jobs j, b WHERE j.date_modified BETWEEN b.lo AND b.hi)
SELECT c.server, c.job_id, c.date_modified,
    count(v.start) FILTER (WHERE v.start < c.date_modified) AS runs_before,
    count(v.start) FILTER (WHERE v.start < c.date_modified AND v.run_status = 0) AS failed_before,
    count(v.start) FILTER (WHERE v.start >= c.date_modified) AS runs_after,
    count(v.start) FILTER (WHERE v.start >= c.date_modified AND v.run_status = 0) AS failed_after
FROM c LEFT JOIN v ON v.server = c.server AND v.job_id = c.job_id
GROUP BY c.server, c.job_id, c.date_modified
