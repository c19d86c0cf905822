-- Distinct history rows and greatest instance id per server and run month.
WITH r AS (SELECT DISTINCT * FROM job_history)
SELECT server, CAST(CASE WHEN run_date IS NULL OR run_date = 0 THEN 0 ELSE run_date // 100 END AS INTEGER) AS run_month,
    count(*) AS rows, max(instance_id) AS max_instance_id
FROM r GROUP BY ALL
