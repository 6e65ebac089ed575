WITH projects AS (
    SELECT order_date, false AS is_slice, anchor_name AS project, sum(origin_gmv) AS paid, sum(final_gmv) AS kept,
           coalesce(max(agency_income), 0) AS income
    FROM dws_sales_daily
    LEFT JOIN ads_income_forecast USING (order_date, anchor_name)
    GROUP BY ALL
    UNION ALL
    SELECT order_date, true, 'slices', sum(origin_gmv), sum(final_gmv), sum(estimated_income + service_income)::DOUBLE
    FROM dws_slices
    GROUP BY ALL
)
SELECT order_date, is_slice, project, paid::DECIMAL(18, 2) AS origin_gmv, kept::DECIMAL(18, 2) AS final_gmv,
       kept / nullif(paid, 0) AS final_rate, income
FROM projects
WHERE order_date BETWEEN '2025-04-01' AND '2025-04-20'
