-- Schedules per server and frequency label.
SELECT server, CASE freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
         WHEN 32 THEN 'Monthly' WHEN 64 THEN 'When SQL Server Agent starts'
         WHEN 128 THEN 'When the CPU(s) become idle' ELSE '' END AS frequency, count(*) AS schedules, count(*) FILTER (WHERE enabled = 1) AS enabled_schedules
FROM schedules GROUP BY ALL
