WITH affected AS (
    SELECT min(order_create_time - INTERVAL 4 HOUR)::DATE AS first_day
    FROM order_versions
    WHERE oid IN (SELECT oid FROM cps_orders WHERE fetched_at >= '2025-04-21')
)
SELECT order_date, count(*) AS row_count, sum(origin_gmv)::DECIMAL(18, 2) AS origin_gmv,
       sum(final_gmv)::DECIMAL(18, 2) AS final_gmv, sum(origin_orders)::BIGINT AS origin_orders,
       sum(commission)::DECIMAL(18, 5) AS commission,
       coalesce(order_date >= (SELECT first_day FROM affected), false) AS rebuilt
FROM dws_sales_daily
GROUP BY order_date
