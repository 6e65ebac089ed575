SELECT *, final_orders - sent_orders AS waiting_orders,
       (((sent_orders * 20000 + final_orders) // nullif(final_orders * 2, 0)) * 0.0001)::DECIMAL(10, 4) AS send_rate,
       ((((origin_orders - final_orders) * 20000 + origin_orders) // (origin_orders * 2)) * 0.0001)::DECIMAL(10, 4)
           AS invalid_rate
FROM (
    SELECT order_date, item_id, item_title, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2),
           sum(COLUMNS('_orders$|_yesterday$'))::BIGINT
    FROM dws_slices
    WHERE order_date < '2025-04-20' AND origin_orders > 10 AND final_orders > 0
      AND (sent_orders * 20000 + final_orders) // nullif(final_orders * 2, 0) <> 10000
    GROUP BY order_date, item_id, item_title
)
