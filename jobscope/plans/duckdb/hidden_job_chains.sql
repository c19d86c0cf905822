WITH timed AS (
  SELECT DISTINCT server, job_id, instance_id, try_strptime(run_date::VARCHAR, '%Y%m%d') + to_seconds(run_time // 10000 * 3600 + run_time // 100 % 100 * 60 + run_time % 100) AS start, run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS seconds
  FROM job_history WHERE step_id = 0
), runs AS (SELECT *, start + to_seconds(seconds) AS stop FROM timed WHERE start IS NOT NULL AND seconds IS NOT NULL),
totals AS (SELECT server, job_id, count(*) AS n FROM runs GROUP BY ALL),
follows AS (
  SELECT a.server, a.job_id AS first_job, b.job_id AS next_job,
         count(DISTINCT a.instance_id) AS runs_followed, count(DISTINCT b.instance_id) AS runs_following
  FROM runs a JOIN runs b ON a.server = b.server AND b.start >= a.stop AND b.start <= a.stop + INTERVAL 300 SECOND
  WHERE a.job_id <> b.job_id GROUP BY ALL
)
SELECT f.*, least(runs_followed / x.n, runs_following / y.n) AS strength
FROM follows f JOIN totals x ON x.server = f.server AND x.job_id = first_job
JOIN totals y ON y.server = f.server AND y.job_id = next_job
