SELECT (order_create_time - INTERVAL 4 HOUR)::DATE AS order_date, account_id,
       count(*) AS origin_orders,
       coalesce(sum(order_trade_amount), 0)::BIGINT AS origin_cents,
       count(*) FILTER (cps_order_status IS DISTINCT FROM 80) AS final_orders,
       coalesce(sum(order_trade_amount) FILTER (cps_order_status IS DISTINCT FROM 80), 0)::BIGINT AS final_cents
FROM ods_orders
WHERE order_create_time IS NOT NULL
GROUP BY ALL
