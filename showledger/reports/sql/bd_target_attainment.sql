WITH actuals AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, bd_name, sum(origin_gmv) AS paid, sum(final_gmv) AS kept
    FROM dws_sales_owned WHERE bd_name IS NOT NULL GROUP BY ALL
), targets AS (
    SELECT month_text, person AS bd_name, round(first(amount1 ORDER BY row_id), 2) AS amount
    FROM sheet_rows WHERE sheet = 'bd_target' AND month_text IS NOT NULL AND person IS NOT NULL GROUP BY ALL
)
SELECT month_text, bd_name, team, coalesce(paid, 0)::DECIMAL(18, 2) AS origin_gmv,
       coalesce(kept, 0)::DECIMAL(18, 2) AS final_gmv, coalesce(amount, 0)::DECIMAL(18, 2) AS gmv_target,
       final_gmv / nullif(gmv_target, 0) AS attainment
FROM actuals
FULL JOIN targets USING (month_text, bd_name)
LEFT JOIN bd_team_members USING (bd_name)
