SELECT item_id,
       (SELECT max(item_title) FROM dws_sales_owned a WHERE a.item_id = s.item_id) AS item_title,
       string_agg(DISTINCT anchor_name, ', ' ORDER BY anchor_name) AS anchor_names,
       sum(origin_gmv)::DECIMAL(18, 2) AS origin_gmv,
       (SELECT min(order_date) FROM dws_sales_owned a
        WHERE a.item_id = s.item_id AND a.order_date BETWEEN '2024-10-01' AND '2025-04-20') AS first_sell_date
FROM dws_sales_owned s
WHERE product_id IS NULL AND item_id IS NOT NULL AND order_date BETWEEN '2025-01-01' AND '2025-04-20'
GROUP BY item_id
