-- Details of weekly schedules.
SELECT server, schedule_id, CASE WHEN freq_recurrence_factor > 1 THEN 'Every ' || CAST(freq_recurrence_factor AS VARCHAR) || ' weeks on ' ELSE 'On ' END
         || concat_ws(', ',
                CASE WHEN freq_interval & 1 = 1 THEN 'Sunday' END,
                CASE WHEN freq_interval & 2 = 2 THEN 'Monday' END,
                CASE WHEN freq_interval & 4 = 4 THEN 'Tuesday' END,
                CASE WHEN freq_interval & 8 = 8 THEN 'Wednesday' END,
                CASE WHEN freq_interval & 16 = 16 THEN 'Thursday' END,
                CASE WHEN freq_interval & 32 = 32 THEN 'Friday' END,
                CASE WHEN freq_interval & 64 = 64 THEN 'Saturday' END) AS details FROM schedules WHERE freq_type = 8
