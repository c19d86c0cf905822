-- Each history row once per server and instance id.
SELECT DISTINCT * FROM job_history
