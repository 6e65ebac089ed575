-- The running month's sales and targets, with yesterday's figures repeated in columns of their own.
SELECT anchor_name,
       CASE WHEN order_date = '2025-04-20' THEN COLUMNS('^(origin|final)_(gmv|orders)$|^commission$') END AS 'last_\0',
       origin_gmv, final_gmv, commission, origin_orders, final_orders
FROM dws_sales_daily
WHERE order_date BETWEEN '2025-04-01' AND '2025-04-20'
UNION ALL BY NAME
SELECT anchor_name, final_target FROM ods_targets WHERE month_text = '2025-04' AND anchor_name <> 'slices'
