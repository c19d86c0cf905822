-- Jobs per category name, missing categories as NULL.
SELECT c.name AS category, count(*) AS jobs, count(*) FILTER (WHERE j.enabled = 1) AS enabled_jobs,
    count(DISTINCT j.server) AS servers
FROM jobs j LEFT JOIN categories c ON c.server = j.server AND c.category_id = j.category_id
GROUP BY c.name
