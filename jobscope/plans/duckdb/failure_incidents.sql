WITH failed AS (
  SELECT DISTINCT server, instance_id, job_id,
         try_strptime(run_date::VARCHAR, '%Y%m%d')
           + to_seconds(run_time // 10000 * 3600 + run_time // 100 % 100 * 60 + run_time % 100)
           + to_seconds(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100) AS moment
  FROM job_history WHERE step_id = 0 AND run_status = 0
), marked AS (
  SELECT *, coalesce(epoch(moment) - epoch(lag(moment) OVER w) > 900, true) AS first FROM failed WHERE moment IS NOT NULL
  WINDOW w AS (PARTITION BY server ORDER BY moment, instance_id)
), numbered AS (
  SELECT *, count(*) FILTER (first) OVER (PARTITION BY server ORDER BY moment, instance_id) AS incident FROM marked
)
SELECT server, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS failures, count(DISTINCT job_id) AS jobs
FROM numbered GROUP BY server, incident
