-- Fleet job inventory.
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
SELECT j.server, j.name AS job_name,
    CASE WHEN j.enabled = 1 THEN 'Yes' ELSE 'No' END AS job_enabled,
    (SELECT CASE count(*) WHEN 0 THEN 'None' ELSE CAST(count(*) AS VARCHAR) END
      FROM job_steps x WHERE x.server = j.server AND x.job_id = j.job_id) AS steps,
    (SELECT CASE count(*) WHEN 0 THEN 'None' ELSE CAST(count(*) AS VARCHAR) END
      FROM job_schedules l WHERE l.server = j.server AND l.job_id = j.job_id) AS schedules,
    (SELECT CASE count(*) WHEN 0 THEN 'None' ELSE CAST(count(*) AS VARCHAR) END
      FROM job_schedules l JOIN schedules s ON s.server = l.server AND s.schedule_id = l.schedule_id
      WHERE l.server = j.server AND l.job_id = j.job_id AND s.enabled = 1) AS enabled_schedules,
    p.name AS job_owner,
    CASE WHEN c.name = '[Uncategorized (Local)]' THEN '' ELSE c.name END AS job_category,
    CASE WHEN j.description = 'No description available.' THEN '' ELSE j.description END AS job_description,
    CASE j.notify_level_email WHEN 0 THEN '' WHEN 1 THEN 'On Success' WHEN 2 THEN 'On Failure'
         WHEN 3 THEN 'On Completion (Success or Fail)' END AS email_notify_level,
    CASE WHEN j.notify_email_operator_id = 0 THEN ''
         WHEN o.enabled = 0 THEN '(Disabled) ' || o.email_address
         ELSE o.email_address END AS email_to_notify,
    j.date_created AS created_on, j.date_modified AS last_modified_on,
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
FROM jobs j
LEFT JOIN categories c ON c.server = j.server AND c.category_id = j.category_id
LEFT JOIN operators o ON o.server = j.server AND o.id = j.notify_email_operator_id
LEFT JOIN principals p ON p.sid = j.owner_sid
LEFT JOIN latest h ON h.server = j.server AND h.job_id = j.job_id
