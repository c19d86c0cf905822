-- Steps of existing jobs that no branch path from the start step reaches.
WITH RECURSIVE e AS (
    SELECT s.server, s.job_id, s.step_id AS src, t.step_id AS dst
    FROM job_steps s JOIN job_steps t ON t.server = s.server AND t.job_id = s.job_id
     AND ((s.on_success_action = 3 AND t.step_id = s.step_id + 1) OR (s.on_success_action = 4 AND t.step_id = s.on_success_step_id)
       OR (s.on_fail_action = 3 AND t.step_id = s.step_id + 1) OR (s.on_fail_action = 4 AND t.step_id = s.on_fail_step_id))
),
r(server, job_id, step_id) AS (
    SELECT j.server, j.job_id, s.step_id FROM jobs j
    JOIN job_steps s ON s.server = j.server AND s.job_id = j.job_id AND s.step_id = j.start_step_id
    UNION
    SELECT r.server, r.job_id, e.dst FROM r JOIN e ON e.server = r.server AND e.job_id = r.job_id AND e.src = r.step_id
)
SELECT s.server, s.job_id, s.step_id, s.step_name FROM job_steps s
WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.server = s.server AND j.job_id = s.job_id)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.server = s.server AND r.job_id = s.job_id AND r.step_id = s.step_id)
