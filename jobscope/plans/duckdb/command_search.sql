-- Steps whose command mentions 'update statistics', ignoring case.
SELECT server, job_id, step_id, step_name,
    CAST((length(lower(command)) - length(replace(lower(command), 'update statistics', ''))) // length('update statistics') AS BIGINT) AS occurrences
FROM job_steps WHERE contains(lower(command), 'update statistics')
