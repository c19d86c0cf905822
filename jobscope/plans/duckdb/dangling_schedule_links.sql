-- Links to missing schedules, with the job name if the job exists.
SELECT l.server, l.job_id, l.schedule_id, j.name AS job_name
FROM job_schedules l LEFT JOIN jobs j ON j.server = l.server AND j.job_id = l.job_id
WHERE NOT EXISTS (SELECT 1 FROM schedules s WHERE s.server = l.server AND s.schedule_id = l.schedule_id)
