WITH ways AS (
    SELECT item_id,
           CASE WHEN l.by_anchor = 1
                THEN CASE settle_way WHEN 0 THEN 'online' WHEN 1 THEN 'offline' WHEN 2 THEN 'cash' END
                ELSE CASE selected_settle WHEN 0 THEN 'online' WHEN 1 THEN 'offline' END END AS way
    FROM item_links l
    LEFT JOIN ods_products USING (product_id)
    WHERE l.status_code = 1
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY l.created_at DESC NULLS LAST, link_id DESC) = 1
)
SELECT DISTINCT strftime(order_date, '%Y-%m') AS month_text, item_id, product_id, bd_name, way AS settle_way,
       (com_ratio * 0.01)::DECIMAL(10, 4) AS agreed_rate
FROM dws_sales_owned
LEFT JOIN ods_products USING (product_id)
LEFT JOIN ways USING (item_id)
WHERE product_id IS NOT NULL
