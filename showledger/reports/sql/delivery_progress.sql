WITH rated AS (
    -- Rates in ten-thousandths, rounded half up in integers.
    SELECT *,
           (((sent_orders * 20000 + final_orders) // nullif(final_orders * 2, 0)) * 0.0001)::DECIMAL(10, 4)
               AS send_rate,
           (((final_orders * 20000 + origin_orders) // (origin_orders * 2)) * 0.0001)::DECIMAL(10, 4) AS final_rate
    FROM dws_sales_owned
    WHERE order_date > '2025-03-31' AND origin_orders > 50 AND final_orders > sent_orders
)
SELECT order_date, account_id, anchor_name, item_id, item_title, bd_name, origin_orders, final_orders, sent_orders,
       final_orders - sent_orders AS unsent_orders, origin_orders - final_orders AS lost_orders, sent_yesterday,
       send_rate, final_rate,
       CASE WHEN send_rate >= 0.9 THEN 'green' WHEN send_rate >= 0.6 THEN 'yellow' WHEN send_rate >= 0.3 THEN 'orange'
            ELSE 'red' END AS band
FROM rated
WHERE send_rate < 0.95
