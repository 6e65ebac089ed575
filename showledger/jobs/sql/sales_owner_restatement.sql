SELECT strftime(order_date, '%Y-%m') AS month_text, bd_name, product_id IS NOT NULL AS has_product,
       count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
       coalesce(sum(final_gmv) FILTER (is_old), 0)::DECIMAL(18, 2) AS final_before,
       coalesce(sum(final_gmv) FILTER (NOT is_old), 0)::DECIMAL(18, 2) AS final_after,
       coalesce(sum(commission) FILTER (is_old), 0)::DECIMAL(18, 5) AS commission_before,
       coalesce(sum(commission) FILTER (NOT is_old), 0)::DECIMAL(18, 5) AS commission_after
FROM (SELECT true AS is_old, * FROM owned_before_late_rows UNION ALL SELECT false, * FROM dws_sales_owned)
GROUP BY ALL
