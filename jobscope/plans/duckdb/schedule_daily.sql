-- Details of daily schedules.
SELECT server, schedule_id, CASE WHEN freq_interval <> 1 THEN 'Every ' || CAST(freq_interval AS VARCHAR) || 'days' ELSE '' END AS details FROM schedules WHERE freq_type = 4
