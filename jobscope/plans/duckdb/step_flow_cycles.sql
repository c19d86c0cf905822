-- Jobs whose step branches loop: steps that can reach themselves.
WITH RECURSIVE e AS (
    SELECT s.server, s.job_id, s.step_id AS src, t.step_id AS dst
    FROM job_steps s JOIN job_steps t ON t.server = s.server AND t.job_id = s.job_id
     AND ((s.on_success_action = 3 AND t.step_id = s.step_id + 1) OR (s.on_success_action = 4 AND t.step_id = s.on_success_step_id)
       OR (s.on_fail_action = 3 AND t.step_id = s.step_id + 1) OR (s.on_fail_action = 4 AND t.step_id = s.on_fail_step_id))
),
p(server, job_id, origin, step_id) AS (
    SELECT server, job_id, src, dst FROM e
    UNION
    SELECT p.server, p.job_id, p.origin, e.dst FROM p JOIN e ON e.server = p.server AND e.job_id = p.job_id AND e.src = p.step_id
),
c AS (SELECT DISTINCT server, job_id, origin FROM p WHERE origin = step_id)
SELECT server, job_id, count(*) AS cycle_steps, min(origin) AS smallest_step_id FROM c GROUP BY server, job_id
