-- Each job with its latest outcome rows, formatted; jobs that never ran keep one row.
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
SELECT j.server, j.job_id, j.name AS job_name,
    CASE WHEN h.instance_id IS NULL OR h.run_date = 0 THEN 'No info'
         ELSE printf('%04d/%02d/%02d', h.run_date // 10000, (h.run_date // 100) % 100, h.run_date % 100)
              || ' ' || printf('%02d:%02d:%02d', h.run_time // 10000, (h.run_time // 100) % 100, h.run_time % 100)
    END AS last_run_at,
    CASE WHEN h.instance_id IS NULL OR h.run_duration IS NULL THEN ''
         ELSE printf('%02d:%02d:%02d', h.run_duration // 10000, (h.run_duration // 100) % 100, h.run_duration % 100)
    END AS last_run_duration,
    CASE WHEN h.instance_id IS NULL THEN ''
         WHEN h.run_status = 0 THEN 'Failed' WHEN h.run_status = 1 THEN 'Succeded'
         WHEN h.run_status = 2 THEN 'Retry' WHEN h.run_status = 3 THEN 'Cancelled'
         WHEN h.run_status = 4 THEN 'In Progress' END AS last_run_status,
    coalesce(h.message, '') AS last_run_message
FROM jobs j LEFT JOIN latest h ON h.server = j.server AND h.job_id = j.job_id
