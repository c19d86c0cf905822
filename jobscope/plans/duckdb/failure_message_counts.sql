-- Failed step rows per server, error number and severity.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id <> 0 AND run_status = 0)
SELECT server, sql_message_id, sql_severity, count(*) AS failures, count(DISTINCT job_id) AS jobs,
    max(run_date) AS last_date
FROM r GROUP BY server, sql_message_id, sql_severity
