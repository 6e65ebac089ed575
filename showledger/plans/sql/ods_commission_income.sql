SELECT oid, author_id, author_name, order_status, item_title, order_create_time, order_trade_amount, estimated_income
FROM latest_crawled_lines
WHERE feed = 'commission_income'
