WITH shows AS (
    SELECT session_id, 'record' AS show_feed, account_id, start_time, end_time FROM ods_live_records
    UNION ALL
    SELECT session_id, feed, account_id, start_time, end_time FROM live_sessions WHERE feed = 'plan' AND status_code = 1
)
SELECT oid, session_id, show_feed, start_time, end_time, o.account_id, order_create_time, cps_order_status,
       order_trade_amount
FROM ods_orders o
LEFT JOIN shows s ON s.account_id = o.account_id AND order_create_time BETWEEN start_time AND end_time
WHERE o.account_id IS NOT NULL AND order_create_time IS NOT NULL
