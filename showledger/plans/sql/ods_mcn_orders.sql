SELECT oid, mcn_id, order_create_time, settlement_amount
FROM latest_crawled_lines
WHERE feed = 'mcn_order'
