WITH h AS (SELECT DISTINCT * FROM job_history),
outcomes AS (
  SELECT *, coalesce(lag(instance_id) OVER (PARTITION BY server, job_id ORDER BY instance_id), -1) AS before FROM h WHERE step_id = 0
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY server, job_id ORDER BY run_date, run_time, instance_id) AS i
  FROM outcomes WHERE run_date IS NOT NULL AND run_time IS NOT NULL
), causes AS (
  SELECT o.server, o.job_id, o.instance_id, o.i, s.step_id, s.step_name, s.sql_message_id, s.message
  FROM runs o LEFT JOIN h s ON s.server = o.server AND s.job_id = o.job_id AND s.step_id <> 0 AND s.run_status = 0
    AND s.instance_id > o.before AND s.instance_id < o.instance_id
  WHERE o.run_status = 0
  QUALIFY row_number() OVER (PARTITION BY o.server, o.job_id, o.instance_id ORDER BY s.instance_id DESC NULLS LAST) = 1
)
SELECT server, instance_id, job_id, step_id AS failed_step_id, step_name AS failed_step_name, sql_message_id AS error_number,
       message AS error_message,
       (SELECT count(*) FROM causes e WHERE e.server = c.server AND e.job_id = c.job_id AND e.i < c.i
          AND e.step_id = c.step_id AND e.sql_message_id = c.sql_message_id) AS seen_before,
       (SELECT arg_min(r.instance_id, r.i) FROM runs r WHERE r.server = c.server AND r.job_id = c.job_id AND r.i > c.i AND r.run_status = 1)
         AS recovered_by
FROM causes c
