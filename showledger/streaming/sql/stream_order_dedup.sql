SELECT oid, update_time, cps_order_status, arrival_no, fetched_at, order_trade_amount
FROM cps_orders
WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY oid, update_time, cps_order_status ORDER BY arrival_no) = 1
