-- Step executions and failures per step type.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id <> 0)
SELECT s.subsystem, count(*) AS runs, count(*) FILTER (WHERE r.run_status = 0) AS failures,
    count(*) FILTER (WHERE r.run_status = 0) / count(*) AS failure_rate
FROM r JOIN job_steps s ON s.server = r.server AND s.job_id = r.job_id AND s.step_id = r.step_id
GROUP BY s.subsystem
