-- Rows and distinct rows per table and server.
SELECT 'jobs' AS table_name, server, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM jobs x WHERE x.server = t.server)) AS distinct_rows FROM jobs t GROUP BY server
UNION ALL SELECT 'job_steps', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM job_steps x WHERE x.server = t.server)) FROM job_steps t GROUP BY server
UNION ALL SELECT 'job_history', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM job_history x WHERE x.server = t.server)) FROM job_history t GROUP BY server
UNION ALL SELECT 'schedules', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM schedules x WHERE x.server = t.server)) FROM schedules t GROUP BY server
UNION ALL SELECT 'job_schedules', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM job_schedules x WHERE x.server = t.server)) FROM job_schedules t GROUP BY server
UNION ALL SELECT 'categories', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM categories x WHERE x.server = t.server)) FROM categories t GROUP BY server
UNION ALL SELECT 'operators', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM operators x WHERE x.server = t.server)) FROM operators t GROUP BY server
UNION ALL SELECT 'proxies', server, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM proxies x WHERE x.server = t.server)) FROM proxies t GROUP BY server
UNION ALL SELECT 'principals', '', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM principals)) FROM principals
