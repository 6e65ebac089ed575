SELECT account_id, start_time, end_time, count(*) AS order_count,
       coalesce(sum(order_trade_amount), 0)::BIGINT AS origin_cents,
       coalesce(sum(order_trade_amount) FILTER (cps_order_status IS DISTINCT FROM 80), 0)::BIGINT AS final_cents
FROM (
    SELECT o.*, start_time, end_time
    FROM ods_orders o
    JOIN ods_live_records r ON r.account_id = o.account_id AND order_create_time BETWEEN start_time AND end_time
    QUALIFY start_time = max(start_time) OVER (PARTITION BY oid)
)
GROUP BY ALL
