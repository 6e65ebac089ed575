SELECT user_id, user_name, user_role, mobile,
       CASE status_code WHEN 1 THEN 'active' WHEN 0 THEN 'disabled' ELSE 'unknown' END AS user_status,
       created_at, updated_at
FROM staff_users
