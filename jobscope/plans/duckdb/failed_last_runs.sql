-- Latest outcome rows that failed, for jobs that exist.
WITH o AS (
    SELECT DISTINCT * FROM job_history
    WHERE step_id = 0 AND run_date IS NOT NULL AND run_time IS NOT NULL
), d AS (
    SELECT server, job_id, max(run_date) AS md FROM o GROUP BY server, job_id
), t AS (
    SELECT o.server, o.job_id, d.md, max(o.run_time) AS mt
    FROM o JOIN d ON o.server = d.server AND o.job_id = d.job_id AND o.run_date = d.md
    GROUP BY o.server, o.job_id, d.md
), latest AS (
    SELECT o.* FROM o JOIN t
      ON o.server = t.server AND o.job_id = t.job_id AND o.run_date = t.md AND o.run_time = t.mt
)
SELECT h.server, h.job_id, j.name AS job_name, j.enabled, h.instance_id, h.run_date, h.run_time,
    h.run_duration, h.message
FROM latest h JOIN jobs j ON j.server = h.server AND j.job_id = h.job_id
WHERE h.run_status = 0
