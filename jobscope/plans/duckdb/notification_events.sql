-- Notification records for finished runs that the job's e-mail level asks to report.
WITH r AS (SELECT DISTINCT server, instance_id, job_id, run_status FROM job_history WHERE step_id = 0)
SELECT r.server, r.instance_id, r.job_id, j.name AS job_name, r.run_status,
    CASE WHEN o.enabled = 1 THEN o.email_address END AS recipient
FROM r JOIN jobs j ON j.server = r.server AND j.job_id = r.job_id
LEFT JOIN operators o ON o.server = j.server AND o.id = j.notify_email_operator_id
WHERE (j.notify_level_email = 1 AND r.run_status = 1) OR (j.notify_level_email = 2 AND r.run_status = 0)
   OR (j.notify_level_email = 3 AND r.run_status <> 4)
