-- Steps and jobs per run-as proxy.
SELECT s.server, s.proxy_id, p.name AS proxy_name, p.enabled AS proxy_enabled,
    count(*) AS steps, count(DISTINCT s.job_id) AS jobs
FROM job_steps s LEFT JOIN proxies p ON p.server = s.server AND p.proxy_id = s.proxy_id
WHERE s.proxy_id IS NOT NULL
GROUP BY s.server, s.proxy_id, p.name, p.enabled
