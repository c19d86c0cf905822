-- Enabled jobs whose owner sid names a disabled principal.
SELECT j.server, j.job_id, j.name AS job_name, j.owner_sid, p.name AS owner_name
FROM jobs j
JOIN (SELECT DISTINCT sid, name FROM principals WHERE is_disabled = 1) p ON p.sid = j.owner_sid
WHERE j.enabled = 1
