SELECT strftime(order_create_time, '%Y-%m') AS month_text, account_id, item_id, item_title, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS origin_gmv,
       coalesce(sum(amount) FILTER (order_status <> 'invalid'), 0)::DECIMAL(18, 2) AS final_gmv,
       (coalesce(sum(estimated_income), 0) + coalesce(sum(service_income), 0))::DECIMAL(18, 5) AS commission
FROM dwd_orders o
WHERE order_create_time IS NOT NULL AND account_id IN (SELECT account_id FROM ods_live_records)
  AND oid NOT IN (SELECT oid FROM ods_recreation)
  AND NOT EXISTS (SELECT 1 FROM ods_live_records r
                  WHERE r.account_id = o.account_id AND order_create_time BETWEEN start_time AND end_time)
GROUP BY ALL
