-- Details of monthly schedules.
SELECT server, schedule_id, 'On day ' || CAST(freq_interval AS VARCHAR) || CASE WHEN freq_recurrence_factor <> 1 THEN ' of every ' || CAST(freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END AS details FROM schedules WHERE freq_type = 16
