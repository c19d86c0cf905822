-- Enabled jobs where neither the e-mail level nor the event-log level is 2 (failure) or 3 (completion).
SELECT server, job_id, name AS job_name,
    CASE notify_level_email WHEN 0 THEN '' WHEN 1 THEN 'On Success' WHEN 2 THEN 'On Failure'
         WHEN 3 THEN 'On Completion (Success or Fail)' END AS email_notify_level,
    CASE notify_level_eventlog WHEN 0 THEN '' WHEN 1 THEN 'On Success' WHEN 2 THEN 'On Failure'
         WHEN 3 THEN 'On Completion (Success or Fail)' END AS eventlog_notify_level
FROM jobs
WHERE enabled = 1
  AND NOT coalesce(notify_level_email IN (2, 3), false)
  AND NOT coalesce(notify_level_eventlog IN (2, 3), false)
