-- Longest run of consecutive failed outcomes per job.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_date IS NOT NULL AND run_time IS NOT NULL),
o AS (SELECT server, job_id, instance_id, run_status,
             row_number() OVER (PARTITION BY server, job_id ORDER BY run_date, run_time, instance_id) AS pos
      FROM r),
f AS (SELECT *, pos - row_number() OVER (PARTITION BY server, job_id ORDER BY pos) AS grp FROM o WHERE run_status = 0),
s AS (SELECT server, job_id, grp, count(*) AS len, min(pos) AS first_pos, arg_min(instance_id, pos) AS first_id
      FROM f GROUP BY ALL),
b AS (SELECT server, job_id, sum(len) AS failures, max(len) AS longest FROM s GROUP BY ALL)
SELECT b.server, b.job_id, CAST(b.failures AS BIGINT) AS failures, b.longest AS longest_streak,
    (SELECT arg_min(s.first_id, s.first_pos) FROM s WHERE s.server = b.server AND s.job_id = b.job_id AND s.len = b.longest) AS streak_start_instance
FROM b
