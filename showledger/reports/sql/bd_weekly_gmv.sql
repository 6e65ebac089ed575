WITH kinds AS (
    SELECT 'bd' AS row_kind, * FROM dws_sales_owned WHERE bd_name IS NOT NULL
    UNION ALL SELECT 'self_sourced', * FROM dws_sales_owned WHERE bd_name IS NULL AND product_id IS NOT NULL
    UNION ALL SELECT 'no_process', * REPLACE (NULL AS bd_name) FROM dws_sales_owned WHERE product_id IS NULL
)
SELECT date_trunc('week', order_date)::DATE AS week_start, row_kind, bd_name, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2),
       sum(k.commission)::DECIMAL(18, 5) AS commission,
       sum(k.commission) / nullif(sum(k.final_gmv), 0) AS commission_rate
FROM (SELECT * FROM kinds UNION ALL SELECT * REPLACE ('total' AS row_kind, NULL AS bd_name) FROM kinds) k
GROUP BY ALL
