-- Each job's schedules in plain English; jobs without a category are left out.
SELECT j.server, j.name AS job_name,
    coalesce(sc.name, '') AS schedule_name,
    CASE WHEN sc.enabled = 1 THEN 'Yes' WHEN sc.name IS NOT NULL AND sc.enabled = 0 THEN 'No' ELSE '' END AS schedule_enabled,
    CASE sc.freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
         WHEN 32 THEN 'Monthly' WHEN 64 THEN 'When SQL Server Agent starts'
         WHEN 128 THEN 'When the CPU(s) become idle' ELSE '' END AS frequency,
    CASE sc.freq_type WHEN 4 THEN CASE WHEN sc.freq_interval <> 1 THEN 'Every ' || CAST(sc.freq_interval AS VARCHAR) || 'days' ELSE '' END WHEN 8 THEN CASE WHEN sc.freq_recurrence_factor > 1 THEN 'Every ' || CAST(sc.freq_recurrence_factor AS VARCHAR) || ' weeks on ' ELSE 'On ' END
         || concat_ws(', ',
                CASE WHEN sc.freq_interval & 1 = 1 THEN 'Sunday' END,
                CASE WHEN sc.freq_interval & 2 = 2 THEN 'Monday' END,
                CASE WHEN sc.freq_interval & 4 = 4 THEN 'Tuesday' END,
                CASE WHEN sc.freq_interval & 8 = 8 THEN 'Wednesday' END,
                CASE WHEN sc.freq_interval & 16 = 16 THEN 'Thursday' END,
                CASE WHEN sc.freq_interval & 32 = 32 THEN 'Friday' END,
                CASE WHEN sc.freq_interval & 64 = 64 THEN 'Saturday' END) WHEN 16 THEN 'On day ' || CAST(sc.freq_interval AS VARCHAR) || CASE WHEN sc.freq_recurrence_factor <> 1 THEN ' of every ' || CAST(sc.freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END WHEN 32 THEN 'On ' || CASE sc.freq_relative_interval WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 4 THEN '3rd' WHEN 8 THEN '4th' WHEN 16 THEN 'last' END
         || ' ' || CASE sc.freq_interval WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
                    WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday'
                    WHEN 8 THEN 'day' WHEN 9 THEN 'weekday' WHEN 10 THEN 'weekend day' END
         || CASE WHEN sc.freq_recurrence_factor <> 1 THEN ' of every ' || CAST(sc.freq_recurrence_factor AS VARCHAR) || ' months' ELSE ' of each month' END ELSE '' END AS frequency_details,
    CASE WHEN sc.freq_subday_type = 1 THEN printf('%02d:%02d:%02d', sc.active_start_time // 10000, (sc.active_start_time // 100) % 100, sc.active_start_time % 100)
         WHEN sc.freq_subday_type IN (2, 4, 8) THEN 'Every '
              || CASE WHEN sc.freq_subday_interval > 1
                      THEN CAST(sc.freq_subday_interval AS VARCHAR) || ' ' || CASE sc.freq_subday_type WHEN 2 THEN 'seconds' WHEN 4 THEN 'minutes' ELSE 'hours' END
                      ELSE CASE sc.freq_subday_type WHEN 2 THEN 'second' WHEN 4 THEN 'minute' ELSE 'hour' END END
              || ' between ' || printf('%02d:%02d:%02d', sc.active_start_time // 10000, (sc.active_start_time // 100) % 100, sc.active_start_time % 100) || ' and ' || printf('%02d:%02d:%02d', sc.active_end_time // 10000, (sc.active_end_time // 100) % 100, sc.active_end_time % 100)
         ELSE '' END AS time_of_day
FROM jobs j
JOIN categories c ON c.server = j.server AND c.category_id = j.category_id
LEFT JOIN job_schedules l ON l.server = j.server AND l.job_id = j.job_id
LEFT JOIN schedules sc ON sc.server = l.server AND sc.schedule_id = l.schedule_id
