-- Each outcome row with the step rows written after the job's previous outcome row.
WITH r AS (SELECT DISTINCT server, instance_id, job_id, step_id, run_status FROM job_history
           WHERE step_id IS NOT NULL AND instance_id IS NOT NULL),
o AS (SELECT *, lag(instance_id) OVER (PARTITION BY server, job_id ORDER BY instance_id) AS prev FROM r WHERE step_id = 0)
SELECT o.server, o.instance_id, o.job_id, o.run_status,
    count(s.instance_id) AS steps_run,
    count(s.instance_id) FILTER (WHERE s.run_status = 0) AS failed_steps,
    arg_max(s.step_id, s.instance_id) AS last_step_id
FROM o LEFT JOIN r s ON s.server = o.server AND s.job_id = o.job_id AND s.step_id <> 0
    AND s.instance_id < o.instance_id AND (o.prev IS NULL OR s.instance_id > o.prev)
GROUP BY o.server, o.instance_id, o.job_id, o.run_status
