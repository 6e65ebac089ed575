SELECT order_date, account_id, item_id, item_title, anchor_name, origin_gmv,
       order_date + 1 + TIME '12:00:00' AS update_at, update_at - INTERVAL 3 DAY AS protection_until
FROM dws_sales_daily
WHERE origin_gmv >= 30000
