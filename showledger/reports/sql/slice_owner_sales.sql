WITH periods(period, first_day) AS (VALUES ('yesterday', DATE '2025-04-20'), ('month', DATE '2025-04-01')),
sold AS (
    SELECT period, s.*, anchor_name
    FROM periods
    LEFT JOIN dws_slices s ON order_date BETWEEN first_day AND '2025-04-20'
    LEFT JOIN dim_accounts a ON a.account_id = s.account_id
), kinds AS (
    SELECT 'owner' AS row_kind, coalesce(anchor_name, 'unassigned') AS owner_name, * FROM sold WHERE channel <> 'mcn'
    UNION ALL
    SELECT 'mcn', NULL, * FROM sold WHERE channel = 'mcn'
    UNION ALL
    SELECT 'total', NULL, * FROM sold
)
SELECT period, row_kind, owner_name, coalesce(sum(COLUMNS(['origin_gmv', 'final_gmv'])), 0)::DECIMAL(18, 2),
       coalesce(sum(origin_orders), 0)::BIGINT AS origin_orders,
       coalesce(sum(estimated_income + service_income), 0)::DECIMAL(18, 5) AS total_income
FROM kinds
GROUP BY period, row_kind, owner_name
