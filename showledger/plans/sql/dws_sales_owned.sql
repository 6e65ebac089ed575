SELECT order_date, account_id, s.item_id, item_title, anchor_name, start_date, end_date, product_id, product_name,
       item_category, bd_name, product_submit_at, origin_gmv, final_gmv, origin_orders, final_orders, sent_orders,
       sent_yesterday, commission
FROM dws_sales_daily s
LEFT JOIN dwd_item_periods p ON p.item_id = s.item_id AND order_date BETWEEN start_date AND end_date
