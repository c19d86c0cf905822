-- When and to whom each job sends e-mail.
SELECT j.server, j.job_id,
    CASE j.notify_level_email WHEN 0 THEN '' WHEN 1 THEN 'On Success' WHEN 2 THEN 'On Failure'
         WHEN 3 THEN 'On Completion (Success or Fail)' END AS email_notify_level,
    CASE WHEN j.notify_email_operator_id = 0 THEN ''
         WHEN o.enabled = 0 THEN '(Disabled) ' || o.email_address
         ELSE o.email_address END AS email_to_notify
FROM jobs j LEFT JOIN operators o ON o.server = j.server AND o.id = j.notify_email_operator_id
