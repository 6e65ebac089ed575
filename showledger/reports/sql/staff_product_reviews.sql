-- Product reviews by a user who is no administrator, with that user's name.
SELECT l.*, target_id AS product_id, user_name AS reviewer
FROM action_log l
LEFT JOIN staff_users u ON u.user_id = l.user_id
WHERE target_kind = 'product' AND l.user_id IS NOT NULL AND user_role IS DISTINCT FROM 'admin'
