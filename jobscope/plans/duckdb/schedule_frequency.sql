-- Frequency label and details of every schedule.
SELECT server, schedule_id, CASE freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
         WHEN 32 THEN 'Monthly' WHEN 64 THEN 'When SQL Server Agent starts'
         WHEN 128 THEN 'When the CPU(s) become idle' ELSE '' END AS frequency, CASE freq_type WHEN 4 THEN CASE WHEN freq_interval <> 1 THEN 'Every ' || CAST(freq_interval AS VARCHAR) || 'days' ELSE '' END WHEN 8 THEN CASE WHEN freq_recurrence_factor > 1 THEN 'Every ' || CAST(freq_recurrence_factor AS VARCHAR) || ' weeks on ' ELSE 'On ' END
         || concat_ws(', ',
                CASE WHEN freq_interval & 1 = 1 THEN 'Sunday' END,
                CASE WHEN freq_interval & 2 = 2 THEN 'Monday' END,
                CASE WHEN freq_interval & 4 = 4 THEN 'Tuesday' END,
                CASE WHEN freq_interval & 8 = 8 THEN 'Wednesday' END,
                CASE WHEN freq_interval & 16 = 16 THEN 'Thursday' END,
                CASE WHEN freq_interval & 32 = 32 THEN 'Friday' END,
                CASE WHEN freq_interval & 64 = 64 THEN 'Saturday' END) WHEN 16 THEN 'On day ' || CAST(freq_interval AS VARCHAR) || CASE WHEN freq_recurrence_factor <> 1 THEN ' of every ' || CAST(freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END WHEN 32 THEN 'On ' || CASE freq_relative_interval WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 4 THEN '3rd' WHEN 8 THEN '4th' WHEN 16 THEN 'last' END
         || ' ' || CASE freq_interval WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
                    WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday'
                    WHEN 8 THEN 'day' WHEN 9 THEN 'weekday' WHEN 10 THEN 'weekend day' END
         || CASE WHEN freq_recurrence_factor <> 1 THEN ' of every ' || CAST(freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END ELSE '' END AS frequency_details FROM schedules
