-- Step inventory with the job's flag, owner, raw category and description and last retries.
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
SELECT s.server, j.name AS job_name,
    CASE WHEN j.enabled = 1 THEN 'Yes' ELSE 'No' END AS job_enabled,
    pr.name AS job_owner, c.name AS job_category, j.description AS job_description,
    s.step_id AS step_number, s.step_name, s.subsystem AS step_type,
    coalesce(px.name, '') AS run_as, coalesce(s.database_name, '') AS database_name, s.command,
    CASE s.on_success_action WHEN 1 THEN 'Quit the job reporting success'
         WHEN 2 THEN 'Quit the job reporting failure' WHEN 3 THEN 'Go to the next step'
         WHEN 4 THEN 'Go to Step: [' || CAST(s.on_success_step_id AS VARCHAR) || '] ' || ok.step_name
    END AS on_success,
    s.retry_attempts, s.retry_interval AS retry_interval_minutes,
    CASE s.on_fail_action WHEN 1 THEN 'Quit the job reporting success'
         WHEN 2 THEN 'Quit the job reporting failure' WHEN 3 THEN 'Go to the next step'
         WHEN 4 THEN 'Go to Step: [' || CAST(s.on_fail_step_id AS VARCHAR) || '] ' || bad.step_name
    END AS on_failure,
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
    s.last_run_retries,
    coalesce(h.message, '') AS last_run_message
FROM job_steps s
JOIN jobs j ON j.server = s.server AND j.job_id = s.job_id
LEFT JOIN job_steps ok ON ok.server = s.server AND ok.job_id = s.job_id AND ok.step_id = s.on_success_step_id
LEFT JOIN job_steps bad ON bad.server = s.server AND bad.job_id = s.job_id AND bad.step_id = s.on_fail_step_id
LEFT JOIN proxies px ON px.server = s.server AND px.proxy_id = s.proxy_id
LEFT JOIN latest h ON h.server = s.server AND h.job_id = s.job_id AND h.step_id = s.step_id
LEFT JOIN categories c ON c.server = j.server AND c.category_id = j.category_id
LEFT JOIN principals pr ON pr.sid = j.owner_sid
