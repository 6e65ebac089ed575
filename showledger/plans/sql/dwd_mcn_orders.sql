SELECT o.oid, o.account_id, m.mcn_id, o.item_id, o.item_title, o.order_status, o.send_status, o.amount,
       o.estimated_income, o.settlement_amount, m.settlement_amount AS service_income, o.order_create_time,
       o.settlement_success_time
FROM dwd_orders o
JOIN ods_mcn_orders m ON m.oid = o.oid AND m.order_create_time IS NOT NULL
