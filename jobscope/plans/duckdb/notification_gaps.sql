-- Jobs asking for e-mail whose operator cannot receive it.
SELECT * FROM (
    SELECT j.server, j.job_id, j.name AS job_name, j.notify_level_email,
        CASE WHEN j.notify_email_operator_id = 0 THEN 'no_operator'
             WHEN o.id IS NULL THEN 'missing_operator'
             WHEN o.enabled = 0 THEN 'disabled_operator'
             WHEN o.email_address IS NULL OR trim(o.email_address) = '' THEN 'no_address' END AS reason
    FROM jobs j LEFT JOIN operators o ON o.server = j.server AND o.id = j.notify_email_operator_id
    WHERE j.notify_level_email IN (1, 2, 3)
) WHERE reason IS NOT NULL
