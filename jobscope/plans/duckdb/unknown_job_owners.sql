-- Jobs whose owner sid is not in the principal directory.
SELECT server, job_id, name AS job_name, owner_sid FROM jobs
WHERE owner_sid NOT IN (SELECT sid FROM principals)
