-- Steps, jobs and step types per server and database.
SELECT server, database_name, count(*) AS steps, count(DISTINCT job_id) AS jobs,
    count(DISTINCT subsystem) AS subsystems
FROM job_steps GROUP BY server, database_name
