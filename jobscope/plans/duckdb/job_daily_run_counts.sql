-- Job runs per server and day.
WITH r AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0 AND run_date IS NOT NULL AND run_date <> 0)
SELECT server, run_date, count(*) AS runs, count(*) FILTER (WHERE run_status = 0) AS failed,
    count(*) FILTER (WHERE run_status = 1) AS succeeded,
    count(*) FILTER (WHERE run_status IS DISTINCT FROM 0 AND run_status IS DISTINCT FROM 1) AS other
FROM r GROUP BY server, run_date
