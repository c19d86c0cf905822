-- Schedules linked from two or more jobs.
SELECT s.server, s.schedule_id, s.name AS schedule_name, s.enabled, x.jobs
FROM schedules s JOIN (
    SELECT server, schedule_id, count(DISTINCT job_id) AS jobs FROM job_schedules
    GROUP BY server, schedule_id HAVING count(DISTINCT job_id) >= 2
) x ON x.server = s.server AND x.schedule_id = s.schedule_id
