SELECT p.product_id, s.log_id, date_trunc('week', p.created_at)::DATE AS week_start, bd_name, audit_role, step,
       CASE WHEN s.log_id IS NULL THEN CASE WHEN p.status_code = 2 THEN 'in_quality' END
            WHEN step = 'return' AND audit_role = 'quality' AND roles_count > 1 AND deny_list = '' THEN 'pass'
            WHEN step = 'return' AND audit_role = 'quality' AND roles_count > 1 AND deny_list IS NULL THEN 'unknown'
            WHEN step = 'quality_return' AND roles_count > 1 THEN 'pass'
            WHEN step = 'cost_return' AND roles_count > 1 THEN 'fail'
            WHEN step IN ('quality_return', 'cost_return') THEN 'unknown'
            ELSE raw_verdict END AS verdict,
       deny_list, replace(advice, chr(10), ';') AS advice, desc_num, role_num, role_desc_num, roles_count, last_role,
       last_verdict
FROM ods_products p
LEFT JOIN audit_steps s ON s.product_id = p.product_id
LEFT JOIN action_log l ON l.log_id = s.log_id
LEFT JOIN dwd_suppliers f ON f.supplier_id = p.supplier_id
WHERE by_anchor = 0
