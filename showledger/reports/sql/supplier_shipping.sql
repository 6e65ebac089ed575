WITH supplied AS (
    SELECT item_id, product_id
    FROM dwd_links
    WHERE link_status = 'passed' AND by_anchor = 0
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, link_id DESC) = 1
), waits AS (
    SELECT date_trunc('week', order_create_time - INTERVAL 4 HOUR)::DATE AS week_start, supplier_name, mfr_name,
           order_status <> 'invalid' AS valid, send_status = 'sent' AS sent,
           CASE WHEN order_status = 'invalid' THEN 0
                ELSE (epoch_ms(coalesce(send_time, '2025-04-21 12:00:00')) - epoch_ms(order_create_time)) // 60000
           END AS wait
    FROM dwd_orders
    JOIN supplied s USING (item_id)
    LEFT JOIN dwd_products p ON p.product_id = s.product_id AND sourcing = 'bd'
    LEFT JOIN dwd_suppliers USING (supplier_id)
    WHERE order_create_time IS NOT NULL
)
SELECT week_start, supplier_name, mfr_name,
       sum(wait) / 60 / nullif(count(*) FILTER (valid), 0) AS avg_hours,
       count(*) FILTER (wait > 4320) AS overtime_orders,
       overtime_orders / nullif(count(*) FILTER (valid), 0) AS overtime_rate,
       count(*) FILTER (sent AND NOT valid) / nullif(count(*) FILTER (sent), 0) AS return_rate
FROM waits
GROUP BY week_start, supplier_name, mfr_name
HAVING avg_hours IS NOT NULL OR return_rate IS NOT NULL
