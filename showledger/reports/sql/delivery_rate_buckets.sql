SELECT anchor_name, count(*) FILTER (rate <= 3000) AS low_count,
       count(*) FILTER (rate > 3000 AND rate <= 6000) AS middle_count, count(*) FILTER (rate > 6000) AS high_count
FROM (
    -- The rate in ten-thousandths, rounded half up in integers.
    SELECT anchor_name, (sent_orders * 20000 + final_orders) // nullif(final_orders * 2, 0) AS rate
    FROM dws_sales_daily
    WHERE order_date > '2025-03-31' AND origin_orders > 50 AND final_orders > sent_orders
)
WHERE rate < 9500
GROUP BY ALL
