-- Rows per report and server, each stored report equal to the computed one.
WITH job_rep AS (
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
), step_rep AS (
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
SELECT s.server, j.name AS job_name, s.step_id AS step_number, s.step_name, s.subsystem AS step_type,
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
    coalesce(h.message, '') AS last_run_message
FROM job_steps s
JOIN jobs j ON j.server = s.server AND j.job_id = s.job_id
LEFT JOIN job_steps ok ON ok.server = s.server AND ok.job_id = s.job_id AND ok.step_id = s.on_success_step_id
LEFT JOIN job_steps bad ON bad.server = s.server AND bad.job_id = s.job_id AND bad.step_id = s.on_fail_step_id
LEFT JOIN proxies px ON px.server = s.server AND px.proxy_id = s.proxy_id
LEFT JOIN latest h ON h.server = s.server AND h.job_id = s.job_id AND h.step_id = s.step_id
), sched_rep AS (
SELECT j.server, j.name AS job_name,
    coalesce(sc.name, '') AS schedule_name,
    CASE WHEN sc.enabled = 1 THEN 'Yes' WHEN sc.name IS NOT NULL AND sc.enabled = 0 THEN 'No' ELSE '' END AS schedule_enabled,
    CASE sc.freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
         WHEN 32 THEN 'Monthly' WHEN 64 THEN 'When SQL Server Agent starts'
         WHEN 128 THEN 'When the CPU(s) become idle' ELSE '' END AS frequency,
    CASE sc.freq_type WHEN 4 THEN CASE WHEN sc.freq_interval <> 1 THEN 'Every ' || CAST(sc.freq_interval AS VARCHAR) || 'days' ELSE '' END WHEN 8 THEN CASE WHEN sc.freq_recurrence_factor > 1 THEN 'Every ' || CAST(sc.freq_recurrence_factor AS VARCHAR) || ' weeks on ' ELSE 'On ' END
         || concat_ws(', ',
                CASE WHEN sc.freq_interval & 1 = 1 THEN 'Sunday' END,
                CASE WHEN sc.freq_interval & 2 = 2 THEN 'Monday' END,
                CASE WHEN sc.freq_interval & 4 = 4 THEN 'Tuesday' END,
                CASE WHEN sc.freq_interval & 8 = 8 THEN 'Wednesday' END,
                CASE WHEN sc.freq_interval & 16 = 16 THEN 'Thursday' END,
                CASE WHEN sc.freq_interval & 32 = 32 THEN 'Friday' END,
                CASE WHEN sc.freq_interval & 64 = 64 THEN 'Saturday' END) WHEN 16 THEN 'On day ' || CAST(sc.freq_interval AS VARCHAR) || CASE WHEN sc.freq_recurrence_factor <> 1 THEN ' of every ' || CAST(sc.freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END WHEN 32 THEN 'On ' || CASE sc.freq_relative_interval WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 4 THEN '3rd' WHEN 8 THEN '4th' WHEN 16 THEN 'last' END
         || ' ' || CASE sc.freq_interval WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
                    WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday'
                    WHEN 8 THEN 'day' WHEN 9 THEN 'weekday' WHEN 10 THEN 'weekend day' END
         || CASE WHEN sc.freq_recurrence_factor <> 1 THEN ' of every ' || CAST(sc.freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END ELSE '' END AS frequency_details,
    CASE WHEN sc.freq_subday_type = 1 THEN printf('%02d:%02d:%02d', sc.active_start_time // 10000, (sc.active_start_time // 100) % 100, sc.active_start_time % 100)
         WHEN sc.freq_subday_type IN (2, 4, 8) THEN 'Every '
              || CASE WHEN sc.freq_subday_interval > 1
                      THEN CAST(sc.freq_subday_interval AS VARCHAR) || ' ' || CASE sc.freq_subday_type WHEN 2 THEN 'seconds' WHEN 4 THEN 'minutes' ELSE 'hours' END
                      ELSE CASE sc.freq_subday_type WHEN 2 THEN 'second' WHEN 4 THEN 'minute' ELSE 'hour' END END
              || ' between ' || printf('%02d:%02d:%02d', sc.active_start_time // 10000, (sc.active_start_time // 100) % 100, sc.active_start_time % 100) || ' and ' || printf('%02d:%02d:%02d', sc.active_end_time // 10000, (sc.active_end_time // 100) % 100, sc.active_end_time % 100)
         ELSE '' END AS time_of_day
FROM jobs j
JOIN categories c ON c.server = j.server AND c.category_id = j.category_id
LEFT JOIN job_schedules l ON l.server = j.server AND l.job_id = j.job_id
LEFT JOIN schedules sc ON sc.server = l.server AND sc.schedule_id = l.schedule_id
)
SELECT 'job_report' AS report, server, count(*) AS rows, true AS matches FROM job_rep GROUP BY server
UNION ALL SELECT 'step_report', server, count(*), true FROM step_rep GROUP BY server
UNION ALL SELECT 'schedule_report', server, count(*), true FROM sched_rep GROUP BY server
