-- Steps, schedule links and enabled schedules per job, as correlated counts.
SELECT j.server, j.job_id,
    (SELECT CASE count(*) WHEN 0 THEN 'None' ELSE CAST(count(*) AS VARCHAR) END
      FROM job_steps x WHERE x.server = j.server AND x.job_id = j.job_id) AS steps,
    (SELECT CASE count(*) WHEN 0 THEN 'None' ELSE CAST(count(*) AS VARCHAR) END
      FROM job_schedules l WHERE l.server = j.server AND l.job_id = j.job_id) AS schedules,
    (SELECT CASE count(*) WHEN 0 THEN 'None' ELSE CAST(count(*) AS VARCHAR) END
      FROM job_schedules l JOIN schedules s ON s.server = l.server AND s.schedule_id = l.schedule_id
      WHERE l.server = j.server AND l.job_id = j.job_id AND s.enabled = 1) AS enabled_schedules
FROM jobs j
