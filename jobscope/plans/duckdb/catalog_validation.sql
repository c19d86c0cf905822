-- Integrity violations per server and rule.
WITH h AS (SELECT DISTINCT server, instance_id, job_id FROM job_history),
r AS (
    SELECT server, 'missing_category' AS rule, count(*) AS violations FROM jobs j
    WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.server = j.server AND c.category_id = j.category_id) GROUP BY server
    UNION ALL
    SELECT server, 'unknown_owner', count(*) FROM jobs WHERE owner_sid NOT IN (SELECT sid FROM principals) GROUP BY server
    UNION ALL
    SELECT server, 'missing_operator', count(*) FROM jobs j WHERE notify_email_operator_id <> 0
      AND NOT EXISTS (SELECT 1 FROM operators o WHERE o.server = j.server AND o.id = j.notify_email_operator_id) GROUP BY server
    UNION ALL
    SELECT server, 'orphan_step', count(*) FROM job_steps s
    WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.server = s.server AND j.job_id = s.job_id) GROUP BY server
    UNION ALL
    SELECT server, 'bad_jump', count(*) FROM job_steps s WHERE
      (s.on_success_action = 4 AND NOT EXISTS (SELECT 1 FROM job_steps t WHERE t.server = s.server AND t.job_id = s.job_id AND t.step_id = s.on_success_step_id))
      OR (s.on_fail_action = 4 AND NOT EXISTS (SELECT 1 FROM job_steps t WHERE t.server = s.server AND t.job_id = s.job_id AND t.step_id = s.on_fail_step_id))
    GROUP BY server
    UNION ALL
    SELECT server, 'missing_proxy', count(*) FROM job_steps s WHERE proxy_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM proxies p WHERE p.server = s.server AND p.proxy_id = s.proxy_id) GROUP BY server
    UNION ALL
    SELECT server, 'dangling_link', count(*) FROM job_schedules l
    WHERE NOT EXISTS (SELECT 1 FROM schedules s WHERE s.server = l.server AND s.schedule_id = l.schedule_id) GROUP BY server
    UNION ALL
    SELECT a.server, 'repeated_history', a.n - b.n FROM
      (SELECT server, count(*) AS n FROM job_history GROUP BY server) a
      JOIN (SELECT server, count(*) AS n FROM h GROUP BY server) b ON a.server = b.server
    UNION ALL
    SELECT server, 'undated_history', count(*) FROM job_history WHERE run_date IS NULL OR run_time IS NULL GROUP BY server
    UNION ALL
    SELECT server, 'unknown_job_history', count(*) FROM h
    WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.server = h.server AND j.job_id = h.job_id) GROUP BY server
)
SELECT server, rule, violations FROM r WHERE violations > 0
