-- Job flag, owner, category and description with placeholders blanked.
SELECT j.server, j.job_id, j.name AS job_name,
    CASE WHEN j.enabled = 1 THEN 'Yes' ELSE 'No' END AS job_enabled,
    p.name AS job_owner,
    CASE WHEN c.name = '[Uncategorized (Local)]' THEN '' ELSE c.name END AS job_category,
    CASE WHEN j.description = 'No description available.' THEN '' ELSE j.description END AS job_description
FROM jobs j
LEFT JOIN categories c ON c.server = j.server AND c.category_id = j.category_id
LEFT JOIN principals p ON p.sid = j.owner_sid
