-- Missing ranges of instance ids per server.
WITH i AS (SELECT DISTINCT server, instance_id FROM job_history WHERE instance_id IS NOT NULL),
p AS (SELECT server, instance_id AS b, lag(instance_id) OVER (PARTITION BY server ORDER BY instance_id) AS a FROM i)
SELECT server, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM p WHERE b - a > 1
