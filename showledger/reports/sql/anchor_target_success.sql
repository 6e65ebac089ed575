WITH sold AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, anchor_name, sum(final_gmv) AS kept, sum(commission) AS earned
    FROM dws_sales_daily GROUP BY ALL
)
SELECT month_text, anchor_name, coalesce(kept, 0)::DECIMAL(18, 2) AS final_gmv,
       coalesce(earned, 0)::DECIMAL(18, 5) AS commission, coalesce(t.final_target, 0)::DECIMAL(18, 2) AS final_target,
       coalesce(kept / nullif(t.final_target, 0), 0) AS attainment
FROM sold
FULL JOIN (SELECT * FROM ods_targets WHERE anchor_name <> 'slices') t USING (month_text, anchor_name)
