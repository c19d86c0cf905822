-- Jobs whose last runs failed, with the length of that final streak.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_date IS NOT NULL AND run_time IS NOT NULL),
o AS (SELECT server, job_id, run_date, run_status,
             row_number() OVER (PARTITION BY server, job_id ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS back
      FROM r),
k AS (SELECT server, job_id, coalesce(min(back) FILTER (WHERE run_status <> 0), max(back) + 1) - 1 AS streak,
             max(run_date) FILTER (WHERE back = 1) AS last_date
      FROM o GROUP BY ALL)
SELECT k.server, k.job_id, j.name AS job_name, k.streak AS current_streak, k.last_date AS last_failure_date
FROM k LEFT JOIN jobs j ON j.server = k.server AND j.job_id = k.job_id WHERE k.streak > 0
