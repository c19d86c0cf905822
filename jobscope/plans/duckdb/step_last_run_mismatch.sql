-- Steps whose snapshot date and time match none of their latest history rows.
WITH o AS (
    SELECT DISTINCT * FROM job_history
    WHERE step_id <> 0 AND run_date IS NOT NULL AND run_time IS NOT NULL
), d AS (
    SELECT server, job_id, step_id, max(run_date) AS md FROM o GROUP BY ALL
), t AS (
    SELECT o.server, o.job_id, o.step_id, d.md, max(o.run_time) AS mt
    FROM o JOIN d USING (server, job_id, step_id) WHERE o.run_date = d.md GROUP BY ALL
)
SELECT s.server, s.job_id, s.step_id, s.last_run_date, s.last_run_time, t.md AS history_date, t.mt AS history_time
FROM job_steps s JOIN t ON t.server = s.server AND t.job_id = s.job_id AND t.step_id = s.step_id
WHERE NOT (s.last_run_date = t.md AND s.last_run_time = t.mt) OR s.last_run_date IS NULL OR s.last_run_time IS NULL
