SELECT o.oid, o.account_id, c.author_id, c.author_name, o.item_id, o.item_title,
       o.order_status, o.send_status, o.amount,
       coalesce(o.estimated_income, 0) AS anchor_keep_income,
       0::DECIMAL(18, 2) AS leader_share_income,
       coalesce(c.estimated_income, 0) AS leader_keep_income,
       coalesce(o.service_income, 0) AS leader_origin_income,
       o.order_create_time, o.send_time, o.settlement_success_time
FROM dwd_orders o
JOIN ods_commission_income c ON c.oid = o.oid AND c.order_create_time IS NOT NULL
