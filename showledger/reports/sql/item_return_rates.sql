WITH teamed AS (
    SELECT s.* EXCLUDE (settled_gmv), coalesce(mentor, s.anchor_name) AS team
    FROM dws_sales_daily s
    JOIN dim_accounts USING (account_id)
), lines AS (
    SELECT 'item' AS row_kind, order_date, team, anchor_name, account_id, item_id, item_title, origin_gmv, final_gmv
    FROM teamed WHERE origin_gmv > 500
    UNION ALL BY NAME
    SELECT 'anchor' AS row_kind, order_date, team, anchor_name, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2)
    FROM teamed GROUP BY ALL HAVING sum(teamed.origin_gmv) > 500
)
SELECT *, 1 - final_gmv / origin_gmv AS return_rate
FROM (
    SELECT * FROM lines
    UNION ALL BY NAME
    SELECT row_kind || '_total' AS row_kind, order_date, team, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2)
    FROM lines GROUP BY ALL
)
