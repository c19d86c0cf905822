WITH latest AS (
  SELECT server, job_id, step_id, max((run_date, run_time)) AS moment FROM job_history
  WHERE run_date IS NOT NULL AND run_time IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT server, instance_id,
       CASE WHEN collected_at >= TIMESTAMP '2026-03-01' OR EXISTS (
              SELECT 1 FROM latest l WHERE l.server = h.server AND l.job_id = h.job_id AND l.step_id = h.step_id
                AND l.moment = (h.run_date, h.run_time)
            ) THEN 'keep' ELSE 'archive' END AS destination
FROM job_history h
