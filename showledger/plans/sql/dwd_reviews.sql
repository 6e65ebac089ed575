SELECT log_id, target_kind, target_id, l.user_id, coalesce(user_name, 'unknown') AS reviewer,
       CASE WHEN special = 1 THEN 'special' WHEN special = 0 OR special IS NULL THEN 'regular'
            ELSE 'unknown' END AS audit_type,
       CASE WHEN act_code BETWEEN 0 AND 9
            THEN ['first_bd', 'second_quality', 'second_head', 'final_cost', 'store', 'sample_out', 'sample_back',
                  'link', 'migration', 'shelf'][act_code + 1]
            ELSE 'unknown' END AS audit_act,
       CASE WHEN result_code = -1 THEN 'editing'
            WHEN result_code = 0 THEN 'waiting'
            WHEN result_code IN (1, 3, 7, 9, 12) THEN 'fail'
            WHEN result_code IN (2, 5, 8, 10, 11) THEN 'pass'
            WHEN result_code IN (4, 15) THEN 'barred'
            WHEN result_code = 6 THEN 'cost_waiting'
            WHEN result_code = 13 THEN 'sent_back'
            WHEN result_code = 14 THEN 'returned'
            WHEN result_code IN (16, 17) THEN 'special_fail'
            WHEN result_code = 18 THEN 'escalated'
            WHEN result_code = 19 THEN 'special_waiting'
            ELSE 'unknown' END AS audit_result,
       advice, l.created_at, l.updated_at
FROM action_log l
LEFT JOIN staff_users u ON u.user_id = l.user_id
WHERE target_kind IN ('product', 'supplier')
