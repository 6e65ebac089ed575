-- The last line of every order in each export feed, with its text cells typed.
SELECT feed, file_path, oid, author_id,
       nullif(nullif(COLUMNS(['author_name', 'mcn_id', 'order_status', 'item_title']), ''), '-'),
       CASE WHEN regexp_full_match(order_create_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND NOT starts_with(order_create_time, '0000')
            THEN try_strptime(order_create_time, '%Y-%m-%d %H:%M:%S') END AS order_create_time,
       CASE WHEN regexp_full_match(COLUMNS('_amount$|_income$'), '-?\d{1,12}(\.\d{1,2})?')
            THEN TRY_CAST(COLUMNS('_amount$|_income$') AS DECIMAL(18, 2)) END
FROM crawled_orders
WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, oid ORDER BY arrival_no DESC) = 1
