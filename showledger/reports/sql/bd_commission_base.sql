SELECT order_date, anchor_name, bd_name, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2),
       sum(commission)::DECIMAL(18, 5) AS commission
FROM dws_sales_owned
WHERE bd_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sheet_rows WHERE sheet = 'offline_item' AND ref_id = item_id)
GROUP BY ALL
