-- Reviews not made by an administrator, numbered per target and reviewing role.
SELECT log_id, target_kind, target_id, audit_type, audit_result, advice, reviewer, created_at AS audit_time,
       string_split(audit_act, '_')[1] AS stage, string_split(audit_act, '_')[-1] AS audit_role,
       row_number() OVER (
           PARTITION BY target_kind, target_id, audit_role ORDER BY created_at NULLS FIRST, log_id)::INT AS audit_num
FROM dwd_reviews r
WHERE NOT EXISTS (SELECT 1 FROM staff_users u WHERE u.user_id = r.user_id AND user_role = 'admin')
