SELECT * FROM dwd_orders
