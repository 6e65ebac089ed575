SELECT (coalesce(a.order_create_time, l.order_create_time) - INTERVAL 4 HOUR)::DATE AS order_date,
       CASE WHEN l.oid IS NULL THEN 'affiliate_only'
            WHEN a.oid IS NULL THEN 'leader_only'
            WHEN a.order_trade_amount IS DISTINCT FROM l.order_trade_amount THEN 'amount_differs'
            WHEN a.cps_order_status IS DISTINCT FROM l.cps_order_status THEN 'status_differs'
            ELSE 'agree' END AS finding,
       count(*) AS order_count,
       coalesce(sum(a.order_trade_amount), 0)::BIGINT AS affiliate_cents,
       coalesce(sum(l.order_trade_amount), 0)::BIGINT AS leader_cents
FROM ods_orders a
FULL JOIN ods_leader_orders l ON l.oid = a.oid
GROUP BY ALL
