-- Steps whose job is missing on their server.
SELECT s.server, s.job_id, s.step_id, s.step_name, s.subsystem FROM job_steps s
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.server = s.server AND j.job_id = s.job_id)
