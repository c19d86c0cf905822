-- Jump branches whose target step is missing from the job.
WITH b AS (
    SELECT server, job_id, step_id, 'success' AS branch, on_success_step_id AS target_step_id
    FROM job_steps WHERE on_success_action = 4
    UNION ALL
    SELECT server, job_id, step_id, 'failure', on_fail_step_id FROM job_steps WHERE on_fail_action = 4
)
SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM job_steps t WHERE t.server = b.server AND t.job_id = b.job_id AND t.step_id = b.target_step_id)
