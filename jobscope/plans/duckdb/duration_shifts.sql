WITH timed AS (
  SELECT DISTINCT server, job_id, instance_id, try_strptime(run_date::VARCHAR, '%Y%m%d') + to_seconds(run_time // 10000 * 3600 + run_time // 100 % 100 * 60 + run_time % 100) AS start, run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS seconds
  FROM job_history WHERE step_id = 0 AND run_status = 1
), ranked AS (
  SELECT *, count(*) OVER job AS n, row_number() OVER in_order AS i,
         rank() OVER (PARTITION BY server, job_id ORDER BY seconds)
           + (count(*) OVER (PARTITION BY server, job_id, seconds) - 1) / 2 AS r
  FROM timed WHERE start IS NOT NULL AND seconds IS NOT NULL
  WINDOW job AS (PARTITION BY server, job_id), in_order AS (PARTITION BY server, job_id ORDER BY start, instance_id)
), sums AS (
  SELECT *, abs(2 * sum(r) OVER w - i * (n + 1)) AS u, lead(start) OVER w AS next_start FROM ranked
  WINDOW w AS (PARTITION BY server, job_id ORDER BY i)
), change AS (
  SELECT server, job_id, i AS t, u, n, next_start AS changed_at FROM sums WHERE i < n
  QUALIFY row_number() OVER (PARTITION BY server, job_id ORDER BY u DESC, i) = 1
)
SELECT server, job_id, changed_at, t AS runs_before, any_value(n - t) AS runs_after,
       quantile_disc(seconds, 0.5) FILTER (i <= t) AS median_before,
       quantile_disc(seconds, 0.5) FILTER (i > t) AS median_after,
       least(1.0, 2 * exp(-6 * any_value(u) ^ 2 / (any_value(n)::DOUBLE ^ 3 + any_value(n)::DOUBLE ^ 2))) AS p_value
FROM change JOIN (SELECT server, job_id, i, seconds FROM ranked) USING (server, job_id) GROUP BY server, job_id, changed_at, t
