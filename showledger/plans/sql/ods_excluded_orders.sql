SELECT DISTINCT oid FROM crawled_orders WHERE feed = 'fake_order' AND oid IS NOT NULL
