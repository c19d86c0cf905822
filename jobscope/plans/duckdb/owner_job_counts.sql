-- Jobs per owner sid.
SELECT j.owner_sid, (SELECT p.name FROM principals p WHERE p.sid = j.owner_sid) AS owner,
    count(*) AS jobs, count(*) FILTER (WHERE j.enabled = 1) AS enabled_jobs,
    count(DISTINCT j.server) AS servers
FROM jobs j GROUP BY j.owner_sid
