-- Enabled jobs without a link to an existing enabled schedule.
SELECT j.server, j.job_id, j.name AS job_name,
    (SELECT count(*) FROM job_schedules l WHERE l.server = j.server AND l.job_id = j.job_id) AS links
FROM jobs j
WHERE j.enabled = 1 AND NOT EXISTS (
    SELECT 1 FROM job_schedules l JOIN schedules s ON s.server = l.server AND s.schedule_id = l.schedule_id
    WHERE l.server = j.server AND l.job_id = j.job_id AND s.enabled = 1)
