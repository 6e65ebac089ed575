WITH watched AS (
    SELECT *, string_split(item_category, '>') AS levels
    FROM dws_sales_owned s
    WHERE final_gmv > 10000 AND order_date <= '2025-04-20'
      AND order_date >= (SELECT min(sheet_date) FROM sheet_rows r
                         WHERE sheet = 'report_start' AND r.account_id = s.account_id)
)
SELECT *, 1 - final_gmv / nullif(origin_gmv, 0) AS return_rate, commission / nullif(final_gmv, 0) AS commission_rate
FROM (
    SELECT levels[1] AS category_one, coalesce(levels[2], levels[-1]) AS category_two,
           coalesce(levels[3], levels[-1]) AS category_three, anchor_name, order_date, item_id, item_title,
           sum(COLUMNS('_gmv$'))::DECIMAL(18, 2), sum(commission)::DECIMAL(18, 5) AS commission
    FROM watched
    GROUP BY ALL
)
