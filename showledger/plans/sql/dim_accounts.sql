SELECT account_id,
       CASE status_code WHEN 1 THEN 'authorized' WHEN 0 THEN 'unauthorized' END AS account_status,
       (SELECT user_name FROM staff_users WHERE user_id = a.anchor_id) AS anchor_name,
       CASE anchor_status WHEN 1 THEN 'active' WHEN 2 THEN 'ending' WHEN 3 THEN 'ended' END AS anchor_status,
       CASE line_code WHEN 0 THEN 'special' WHEN 1 THEN 'ecommerce' WHEN 2 THEN 'slice' WHEN 3 THEN 'other' END AS line,
       anchor_type,
       (SELECT user_name FROM staff_users WHERE user_id = a.group_leader) AS group_leader,
       (SELECT user_name FROM staff_users WHERE user_id = a.specific_bd) AS specific_bd,
       (SELECT user_name FROM staff_users WHERE user_id = a.specific_op) AS specific_op,
       (SELECT user_name FROM staff_users WHERE user_id = a.other_commission_belong) AS mentor,
       anchor_commission_rate AS anchor_rate,
       organization_commission_rate AS organization_rate,
       CASE WHEN updated_at > anchor_updated_at THEN updated_at ELSE anchor_updated_at END AS update_at
FROM shop_accounts a
