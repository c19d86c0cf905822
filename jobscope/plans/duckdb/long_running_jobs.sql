-- Runs longer than three times their job's median and than ten minutes.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_duration IS NOT NULL),
s AS (SELECT server, instance_id, job_id, run_date, run_time, CAST(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100) AS BIGINT) AS seconds FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY server, job_id ORDER BY seconds) AS pos,
             count(*) OVER (PARTITION BY server, job_id) AS n FROM s),
m AS (SELECT server, job_id, seconds AS median_seconds FROM o WHERE pos = CAST(ceil(n / 2) AS BIGINT))
SELECT s.server, s.instance_id, s.job_id, s.run_date, s.run_time, s.seconds, m.median_seconds
FROM s JOIN m ON m.server = s.server AND m.job_id = s.job_id
WHERE s.seconds > 3 * m.median_seconds AND s.seconds > 600
