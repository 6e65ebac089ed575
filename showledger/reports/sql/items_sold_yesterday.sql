SELECT order_date, account_id, s.item_id, item_title, anchor_name, first_sell_at, product_name, bd_name,
       product_submit_at, coalesce(first_sell_at < product_submit_at, false) AS sold_early, origin_gmv, final_gmv
FROM dws_sales_daily s
LEFT JOIN dwd_item_periods p ON p.item_id = s.item_id AND order_date BETWEEN start_date AND end_date
WHERE order_date = '2025-04-20'
