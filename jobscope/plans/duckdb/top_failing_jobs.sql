-- The twenty jobs with the most failed runs.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_status = 0),
f AS (SELECT server, job_id, count(*) AS failures FROM r GROUP BY server, job_id),
k AS (SELECT CAST(row_number() OVER (ORDER BY failures DESC, server, job_id) AS INTEGER) AS rank, * FROM f)
SELECT k.rank, k.server, k.job_id, j.name AS job_name, k.failures
FROM k LEFT JOIN jobs j ON j.server = k.server AND j.job_id = k.job_id WHERE k.rank <= 20
