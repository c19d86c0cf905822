-- Enabled weekly links of enabled jobs per weekday.
WITH l AS (
    SELECT l.server, s.freq_interval AS m FROM job_schedules l
    JOIN jobs j ON j.server = l.server AND j.job_id = l.job_id AND j.enabled = 1
    JOIN schedules s ON s.server = l.server AND s.schedule_id = l.schedule_id AND s.enabled = 1 AND s.freq_type = 8
), d(bit, weekday) AS (VALUES (1, 'Sunday'), (2, 'Monday'), (4, 'Tuesday'), (8, 'Wednesday'),
                              (16, 'Thursday'), (32, 'Friday'), (64, 'Saturday'))
SELECT l.server, d.weekday, count(*) AS links FROM l, d WHERE l.m & d.bit = d.bit GROUP BY l.server, d.weekday
