WITH placed AS (
    SELECT bd_name, anchor_name, count(DISTINCT coalesce(product_id::VARCHAR, 'none')) AS products
    FROM dws_sales_owned
    WHERE order_date BETWEEN '2025-04-01' AND '2025-04-20' AND bd_name IS NOT NULL
    GROUP BY ALL
), lines(sheet_name, recipient, figure) AS (
    SELECT 'items', anchor_name, origin_gmv FROM items_sold_yesterday
    UNION ALL
    SELECT 'team', mentor, origin_gmv FROM apprentice_team_sheets
    UNION ALL
    SELECT 'urgent', anchor_name, waiting_orders FROM delivery_backlog WHERE send_rate < 0.6
    UNION ALL
    SELECT 'placements', bd_name, products FROM placed
    UNION ALL
    SELECT 'coverage', bd_name,
           count(*) FILTER (anchor_name IN (SELECT anchor_name FROM dim_accounts WHERE mentor IS NOT NULL))
    FROM placed
    GROUP BY bd_name
)
SELECT sheet_name, recipient, count(*) AS row_count, sum(figure)::DECIMAL(18, 2) AS control_total
FROM lines
GROUP BY ALL
