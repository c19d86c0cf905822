-- Runs more than four population deviations from their job's mean duration.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_duration IS NOT NULL),
s AS (SELECT server, instance_id, job_id, CAST(((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100) AS BIGINT) AS seconds FROM r),
z AS (SELECT *, count(*) OVER w AS n, avg(seconds) OVER w AS mu, stddev_pop(seconds) OVER w AS sd
      FROM s WINDOW w AS (PARTITION BY server, job_id))
SELECT server, instance_id, job_id, seconds, (seconds - mu) / sd AS z
FROM z WHERE n >= 30 AND sd > 0 AND abs((seconds - mu) / sd) > 4
