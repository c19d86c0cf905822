-- Each step's history rows at its greatest run date, then greatest time on that date; ties kept.
WITH o AS (
    SELECT DISTINCT * FROM job_history
    WHERE step_id <> 0 AND run_date IS NOT NULL AND run_time IS NOT NULL
), d AS (
    SELECT server, job_id, step_id, max(run_date) AS md FROM o GROUP BY server, job_id, step_id
), t AS (
    SELECT o.server, o.job_id, o.step_id, d.md, max(o.run_time) AS mt
    FROM o JOIN d ON o.server = d.server AND o.job_id = d.job_id AND o.step_id = d.step_id
                 AND o.run_date = d.md
    GROUP BY o.server, o.job_id, o.step_id, d.md
)
SELECT o.* FROM o JOIN t
  ON o.server = t.server AND o.job_id = t.job_id AND o.step_id = t.step_id
 AND o.run_date = t.md AND o.run_time = t.mt
