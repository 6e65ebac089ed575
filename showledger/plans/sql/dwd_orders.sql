SELECT o.oid, o.account_id, o.buyer_open_id, o.item_id, o.item_title, o.seller_id, l.activity_id,
       CASE o.cps_order_status WHEN 30 THEN 'paid' WHEN 40 THEN 'shipped' WHEN 50 THEN 'received'
            WHEN 60 THEN 'settled' WHEN 80 THEN 'invalid' ELSE 'unknown' END AS order_status,
       CASE o.send_status WHEN 0 THEN 'unsent' WHEN 1 THEN 'sent' ELSE 'unknown' END AS send_status,
       CASE o.settlement_biz_type WHEN 1 THEN 'quick' WHEN 2 THEN 'plan' ELSE 'unknown' END AS biz_type,
       o.num AS item_num,
       (o.order_trade_amount * 0.01)::DECIMAL(18, 2) AS amount,
       (o.estimated_income * 0.01)::DECIMAL(18, 2) AS estimated_income,
       (o.settlement_amount * 0.01)::DECIMAL(18, 2) AS settlement_amount,
       (l.settlement_amount * 0.01)::DECIMAL(18, 2) AS leader_settlement,
       (l.regimental_promotion_amount * 0.00001)::DECIMAL(18, 5) AS service_income,
       (o.commission_rate * 0.001)::DECIMAL(10, 4) AS commission_rate,
       (l.regimental_promotion_rate * 0.001)::DECIMAL(10, 4) AS service_rate,
       o.order_create_time, o.send_time, o.settlement_success_time, o.update_time
FROM ods_orders o
LEFT JOIN ods_leader_orders l ON l.oid = o.oid
WHERE o.update_time IS NOT NULL
