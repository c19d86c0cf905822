-- Jobs pointing at each operator and mails sent to them.
SELECT o.server, o.id, o.name, o.enabled,
    (SELECT count(*) FROM jobs j WHERE j.server = o.server AND j.notify_email_operator_id = o.id) AS jobs,
    (SELECT count(*) FROM jobs j WHERE j.server = o.server AND j.notify_email_operator_id = o.id
        AND j.notify_level_email IN (1, 2, 3)) AS notifying_jobs,
    (SELECT count(DISTINCT h.instance_id) FROM job_history h
      WHERE h.server = o.server AND h.operator_id_emailed = o.id) AS emails
FROM operators o
