-- Orders from re-created clips with their port, author and incomes.
SELECT *
FROM (
    SELECT account_id, author_id::VARCHAR AS author_id, item_id, item_title, order_status, send_status, amount,
           order_create_time, send_time, settlement_success_time,
           anchor_keep_income AS estimated_income, leader_origin_income + leader_keep_income AS service_income,
           CASE WHEN EXISTS (SELECT 1 FROM ods_slice_periods p
                             WHERE p.account_id = c.author_id AND order_create_time BETWEEN start_time AND end_time)
                THEN 'A'
                WHEN NOT EXISTS (SELECT 1 FROM ods_slice_periods p WHERE p.account_id = c.author_id) THEN 'C'
           END AS port
    FROM dwd_commission_orders c
)
WHERE port IS NOT NULL
UNION ALL
SELECT account_id, '-', item_id, item_title, order_status, send_status, amount, order_create_time, send_time,
       settlement_success_time, estimated_income, service_income, 'B'
FROM dwd_recreation_orders
WHERE oid NOT IN (SELECT oid FROM dwd_commission_orders)
