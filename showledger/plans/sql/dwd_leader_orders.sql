SELECT oid, promotion_id, activity_id, item_id, item_title,
       CASE promotion_type WHEN 0 THEN 'none' WHEN 1 THEN 'anchor' WHEN 2 THEN 'leader'
            ELSE 'unknown' END AS promotion_type,
       CASE cps_order_status WHEN 30 THEN 'paid' WHEN 40 THEN 'shipped' WHEN 50 THEN 'received'
            WHEN 60 THEN 'settled' WHEN 80 THEN 'invalid' ELSE 'unknown' END AS order_status,
       CASE send_status WHEN 0 THEN 'unsent' WHEN 1 THEN 'sent' ELSE 'unknown' END AS send_status,
       (order_trade_amount * 0.01)::DECIMAL(18, 2) AS amount,
       (settlement_amount * 0.01)::DECIMAL(18, 2) AS settlement_amount,
       (expend_regimental_settle_amount * 0.001)::DECIMAL(18, 3) AS expended_amount,
       (regimental_promotion_amount * 0.00001)::DECIMAL(18, 5) AS service_income,
       (regimental_promotion_rate * 0.001)::DECIMAL(10, 4) AS service_rate,
       order_create_time, send_time, settlement_success_time, update_time
FROM ods_leader_orders
WHERE update_time IS NOT NULL
