-- Steps of existing jobs with job name, run-as proxy and database.
SELECT s.server, s.job_id, s.step_id, j.name AS job_name,
    coalesce(p.name, '') AS run_as, coalesce(s.database_name, '') AS database_name
FROM job_steps s
JOIN jobs j ON j.server = s.server AND j.job_id = s.job_id
LEFT JOIN proxies p ON p.server = s.server AND p.proxy_id = s.proxy_id
