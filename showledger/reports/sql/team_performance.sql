WITH entries AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, anchor_name, origin_gmv, final_gmv, commission
    FROM dws_sales_daily
    UNION ALL BY NAME
    SELECT month_text, anchor_name, final_target FROM ods_targets
), renamed AS (
    SELECT group_leader,
           e.* REPLACE (coalesce((SELECT arg_min(caption, row_id) FROM sheet_rows
                                  WHERE sheet = 'anchor_merge' AND caption IS NOT NULL AND person = e.anchor_name),
                                 e.anchor_name) AS anchor_name)
    FROM entries e
    JOIN lowest_accounts a ON a.anchor_name = e.anchor_name AND group_leader IS NOT NULL
)
SELECT *, final_gmv / nullif(origin_gmv, 0) AS final_rate,
       coalesce(final_gmv / nullif(final_target, 0), 0) AS attainment
FROM (
    SELECT month_text, group_leader, anchor_name, coalesce(sum(COLUMNS('_gmv$')), 0)::DECIMAL(18, 2),
           coalesce(sum(commission), 0)::DECIMAL(18, 5) AS commission,
           coalesce(sum(final_target), 0)::DECIMAL(18, 2) AS final_target
    FROM renamed
    GROUP BY month_text, group_leader, ROLLUP (anchor_name)
)
