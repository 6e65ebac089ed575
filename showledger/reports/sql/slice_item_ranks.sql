WITH days AS (
    SELECT *, order_date BETWEEN '2025-04-01' AND '2025-04-20' AS this_month, order_date = '2025-04-20' AS last_day
    FROM dws_slices WHERE item_id IS NOT NULL
), items AS (
    SELECT channel, item_id,
           coalesce(sum(origin_orders) FILTER (this_month), 0)::BIGINT AS month_orders,
           coalesce(sum(origin_orders) FILTER (last_day), 0)::BIGINT AS yesterday_orders,
           sum(origin_orders)::BIGINT AS total_orders,
           1 - sum(final_orders) FILTER (this_month) / sum(origin_orders) FILTER (this_month) AS month_return_rate,
           1 - sum(final_orders) FILTER (last_day) / sum(origin_orders) FILTER (last_day) AS yesterday_return_rate,
           1 - sum(final_orders) / sum(origin_orders) AS total_return_rate
    FROM days GROUP BY ALL
), titles AS (
    SELECT item_id, first(item_title ORDER BY order_date DESC, item_title DESC NULLS LAST) AS item_title
    FROM days GROUP BY ALL
)
SELECT channel, item_id, item_title,
       row_number() OVER (PARTITION BY channel ORDER BY month_orders DESC, item_id)::INT AS month_rank,
       CASE WHEN yesterday_orders > 0
            THEN row_number() OVER (PARTITION BY channel ORDER BY yesterday_orders DESC, item_id)::INT
       END AS yesterday_rank,
       items.* EXCLUDE (channel, item_id)
FROM items
JOIN titles USING (item_id)
