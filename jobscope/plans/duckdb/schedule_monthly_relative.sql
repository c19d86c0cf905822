-- Details of relative monthly schedules.
SELECT server, schedule_id, 'On ' || CASE freq_relative_interval WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 4 THEN '3rd' WHEN 8 THEN '4th' WHEN 16 THEN 'last' END
         || ' ' || CASE freq_interval WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
                    WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday'
                    WHEN 8 THEN 'day' WHEN 9 THEN 'weekday' WHEN 10 THEN 'weekend day' END
         || CASE WHEN freq_recurrence_factor <> 1 THEN ' of every ' || CAST(freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END AS details FROM schedules WHERE freq_type = 32
