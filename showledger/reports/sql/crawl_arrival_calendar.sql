WITH arrivals AS (
    SELECT 'commission_income' AS feed, order_create_time::DATE AS day FROM ods_commission_income
    UNION ALL SELECT 'recreation', order_create_time::DATE FROM ods_recreation
    UNION ALL SELECT 'mcn_order', order_create_time::DATE FROM ods_mcn_orders
    UNION ALL SELECT 'live_record', start_time::DATE FROM ods_live_records
), calendar AS (
    SELECT feed, unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-04-21', INTERVAL 1 DAY)) AS window_start
    FROM (SELECT unnest(['commission_income', 'recreation', 'mcn_order', 'live_record']) AS feed)
)
SELECT c.feed, window_start::DATE AS crawl_day, window_start, window_start + INTERVAL 1 DAY AS window_end,
       count(*) FILTER (day = window_start) AS row_count, count(day) AS rows_since, row_count = 0 AS is_gap
FROM calendar c
LEFT JOIN arrivals a ON a.feed = c.feed AND day >= window_start
GROUP BY c.feed, window_start
