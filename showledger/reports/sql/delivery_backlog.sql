SELECT order_date, account_id, item_id, item_title, anchor_name, bd_name, origin_gmv, final_gmv, origin_orders,
       final_orders, sent_orders, sent_yesterday, final_orders - sent_orders AS waiting_orders,
       (((sent_orders * 20000 + final_orders) // nullif(final_orders * 2, 0)) * 0.0001)::DECIMAL(10, 4) AS send_rate,
       ((((origin_orders - final_orders) * 20000 + origin_orders) // (origin_orders * 2)) * 0.0001)::DECIMAL(10, 4)
           AS invalid_rate
FROM dws_sales_owned
WHERE order_date < '2025-04-20' AND origin_orders >= 50 AND send_rate < 1
