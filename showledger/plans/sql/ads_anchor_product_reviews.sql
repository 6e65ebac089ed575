SELECT log_id, product_id, product_name, caption AS product_category, audit_type, audit_role, stage, audit_result,
       advice, audit_num, audit_time, s.user_name AS submitter, a.user_name AS anchor_name, reviewer,
       p.created_at AS submit_time
FROM numbered_reviews
JOIN dwd_products p ON target_kind = 'product' AND product_id = target_id AND sourcing = 'anchor'
LEFT JOIN ods_code_lists ON sheet = 'category' AND ref_id = first_class
LEFT JOIN staff_users s ON s.user_id = p.user_id
LEFT JOIN staff_users a ON a.user_id = CASE WHEN audit_type = 'special' THEN anchor_id ELSE anchor_live END
