WITH with_two_incomes AS (
    SELECT 'dwd_orders' AS table_name, (order_create_time - INTERVAL 4 HOUR)::DATE AS order_date,
           amount AS origin_gmv, estimated_income, service_income
    FROM dwd_orders
    UNION ALL
    SELECT 'dws_slice_' || channel, order_date, origin_gmv, estimated_income, service_income FROM dws_slices
), all_entries AS (
    SELECT table_name, order_date, origin_gmv, coalesce(estimated_income, 0) + coalesce(service_income, 0) AS earned
    FROM with_two_incomes
    UNION ALL
    SELECT 'dws_sales_daily', order_date, origin_gmv, commission FROM dws_sales_daily
    UNION ALL
    SELECT 'dws_sales_owned', order_date, origin_gmv, commission FROM dws_sales_owned
)
SELECT table_name, order_date, count(*) AS row_count, coalesce(sum(origin_gmv), 0)::DECIMAL(18, 2) AS gmv,
       sum(earned)::DECIMAL(18, 5) AS commission
FROM all_entries
GROUP BY ALL
