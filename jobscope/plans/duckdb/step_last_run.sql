-- Each step's snapshot of its last run plus the message of its latest history row.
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
), latest AS (
    SELECT o.* FROM o JOIN t
      ON o.server = t.server AND o.job_id = t.job_id AND o.step_id = t.step_id
     AND o.run_date = t.md AND o.run_time = t.mt
)
SELECT s.server, s.job_id, s.step_id,
    CASE WHEN s.last_run_date IS NULL OR s.last_run_date = 0 THEN 'No info'
         WHEN s.last_run_time IS NULL THEN NULL
         ELSE printf('%04d/%02d/%02d', s.last_run_date // 10000, (s.last_run_date // 100) % 100, s.last_run_date % 100)
              || ' ' || printf('%02d:%02d:%02d', s.last_run_time // 10000, (s.last_run_time // 100) % 100, s.last_run_time % 100)
    END AS last_run_at,
    CASE WHEN (s.last_run_date IS NULL OR s.last_run_date = 0) AND s.last_run_duration = 0 THEN ''
         WHEN s.last_run_duration IS NULL THEN NULL
         ELSE printf('%02d:%02d:%02d', s.last_run_duration // 10000, (s.last_run_duration // 100) % 100, s.last_run_duration % 100)
    END AS last_run_duration,
    CASE WHEN (s.last_run_date IS NULL OR s.last_run_date = 0) AND s.last_run_outcome = 0 THEN ''
         WHEN s.last_run_outcome = 0 THEN 'Failed' WHEN s.last_run_outcome = 1 THEN 'Succeeded'
         WHEN s.last_run_outcome = 2 THEN 'Retry' WHEN s.last_run_outcome = 3 THEN 'Canceled'
         WHEN s.last_run_outcome = 5 THEN 'Unknown' END AS last_run_status,
    coalesce(h.message, '') AS last_run_message
FROM job_steps s
LEFT JOIN latest h ON h.server = s.server AND h.job_id = s.job_id AND h.step_id = s.step_id
