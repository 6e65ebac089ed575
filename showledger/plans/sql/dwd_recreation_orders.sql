SELECT oid, account_id, item_id, item_title, activity_id, order_status, send_status, amount, estimated_income,
       settlement_amount, leader_settlement, service_income, order_create_time, send_time, settlement_success_time
FROM dwd_orders
WHERE oid IN (SELECT oid FROM ods_recreation WHERE order_create_time IS NOT NULL)
