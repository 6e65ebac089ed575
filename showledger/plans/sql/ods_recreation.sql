SELECT oid,
       CASE WHEN regexp_full_match(split_part(file_path, '/', 2), '[0-9]+')
            THEN TRY_CAST(split_part(file_path, '/', 2) AS BIGINT) END AS account_id,
       order_status, item_title, order_create_time, order_trade_amount, estimated_income
FROM latest_crawled_lines
WHERE feed = 'recreation'
