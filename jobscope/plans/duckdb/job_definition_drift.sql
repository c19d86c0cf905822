-- Job names on several servers with differing step lists.
WITH d AS (
    SELECT j.server, j.job_id, j.name,
        (SELECT list((s.step_id, s.subsystem, s.database_name, s.command) ORDER BY s.step_id)
         FROM job_steps s WHERE s.server = j.server AND s.job_id = j.job_id) AS def
    FROM jobs j
), v AS (SELECT name, def, count(*) AS n FROM d GROUP BY name, def)
SELECT n.name AS job_name, n.servers, v2.definitions, v2.top / n.total AS most_common_share
FROM (SELECT name, count(DISTINCT server) AS servers, count(*) AS total FROM d GROUP BY name) n
JOIN (SELECT name, count(*) AS definitions, max(n) AS top FROM v GROUP BY name) v2 ON v2.name = n.name
WHERE n.servers >= 2 AND v2.definitions >= 2
