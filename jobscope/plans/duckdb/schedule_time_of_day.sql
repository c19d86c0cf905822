-- Time-of-day text of every schedule.
SELECT server, schedule_id, CASE WHEN freq_subday_type = 1 THEN printf('%02d:%02d:%02d', active_start_time // 10000, (active_start_time // 100) % 100, active_start_time % 100)
         WHEN freq_subday_type IN (2, 4, 8) THEN 'Every '
              || CASE WHEN freq_subday_interval > 1
                      THEN CAST(freq_subday_interval AS VARCHAR) || ' ' || CASE freq_subday_type WHEN 2 THEN 'seconds' WHEN 4 THEN 'minutes' ELSE 'hours' END
                      ELSE CASE freq_subday_type WHEN 2 THEN 'second' WHEN 4 THEN 'minute' ELSE 'hour' END END
              || ' between ' || printf('%02d:%02d:%02d', active_start_time // 10000, (active_start_time // 100) % 100, active_start_time % 100) || ' and ' || printf('%02d:%02d:%02d', active_end_time // 10000, (active_end_time // 100) % 100, active_end_time % 100)
         ELSE '' END AS time_of_day FROM schedules
