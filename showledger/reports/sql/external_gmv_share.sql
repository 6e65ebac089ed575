SELECT *, (final_gmv - bd_gmv)::DECIMAL(18, 2) AS external_gmv, external_gmv / nullif(final_gmv, 0) AS external_share
FROM (
    SELECT strftime(order_date, '%Y-%m') AS month_text, sum(s.final_gmv)::DECIMAL(18, 2) AS final_gmv,
           coalesce(sum(s.final_gmv) FILTER (bd_name IS NOT NULL), 0)::DECIMAL(18, 2) AS bd_gmv
    FROM dws_sales_owned s
    GROUP BY ALL
)
