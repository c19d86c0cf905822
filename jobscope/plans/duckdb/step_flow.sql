-- Readable success and failure branches, naming jump targets.
SELECT s.server, s.job_id, s.step_id,
    CASE s.on_success_action WHEN 1 THEN 'Quit the job reporting success'
         WHEN 2 THEN 'Quit the job reporting failure' WHEN 3 THEN 'Go to the next step'
         WHEN 4 THEN 'Go to Step: [' || CAST(s.on_success_step_id AS VARCHAR) || '] ' || ok.step_name
    END AS on_success,
    CASE s.on_fail_action WHEN 1 THEN 'Quit the job reporting success'
         WHEN 2 THEN 'Quit the job reporting failure' WHEN 3 THEN 'Go to the next step'
         WHEN 4 THEN 'Go to Step: [' || CAST(s.on_fail_step_id AS VARCHAR) || '] ' || bad.step_name
    END AS on_failure
FROM job_steps s
LEFT JOIN job_steps ok ON ok.server = s.server AND ok.job_id = s.job_id AND ok.step_id = s.on_success_step_id
LEFT JOIN job_steps bad ON bad.server = s.server AND bad.job_id = s.job_id AND bad.step_id = s.on_fail_step_id
