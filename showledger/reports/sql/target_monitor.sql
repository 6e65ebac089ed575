WITH entries AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, anchor_name AS project, final_gmv, 0 AS final_target
    FROM dws_sales_daily
    UNION ALL SELECT strftime(order_date, '%Y-%m'), 'slices', final_gmv, 0 FROM dws_slices
    UNION ALL SELECT month_text, anchor_name, 0, final_target FROM ods_targets
), projects AS (
    SELECT month_text, project, sum(COLUMNS('^final_'))::DECIMAL(18, 2) FROM entries GROUP BY ALL
)
SELECT month_text, project,
       row_number() OVER (
           PARTITION BY month_text
           ORDER BY project <> 'slices', final_gmv DESC, final_target DESC, project)::INT AS rank_no,
       final_gmv, final_target, coalesce(final_gmv / nullif(final_target, 0), 0) AS attainment, mentor
FROM projects
LEFT JOIN lowest_accounts ON anchor_name = project
WHERE final_gmv <> 0 OR final_target <> 0
