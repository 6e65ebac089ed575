SELECT oid, arrival_no, account_id, cps_order_status, order_trade_amount, order_create_time, update_time
FROM order_versions
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY update_time DESC NULLS LAST, arrival_no DESC) = 1
