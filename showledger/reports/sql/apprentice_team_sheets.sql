WITH periods AS (
    SELECT s.*, a.mentor, unit, period_start
    FROM dws_sales_daily s
    JOIN lowest_accounts a ON a.anchor_name = s.anchor_name AND a.mentor <> a.anchor_name
    JOIN (VALUES ('day', DATE '2025-04-20'), ('month', DATE '2025-04-01')) p(unit, period_start)
      ON order_date BETWEEN period_start AND '2025-04-20'
), grains AS (
    SELECT unit || '_item' AS grain, * FROM periods
    UNION ALL
    SELECT unit, * REPLACE (NULL AS account_id, NULL AS item_id, NULL AS item_title) FROM periods
)
SELECT mentor, grain, period_start, anchor_name, account_id, item_id, item_title,
       sum(g.origin_gmv)::DECIMAL(18, 2) AS origin_gmv, sum(g.final_gmv)::DECIMAL(18, 2) AS final_gmv,
       sum(g.estimated_income)::DECIMAL(18, 2) AS estimated_income,
       sum(g.service_income)::DECIMAL(18, 5) AS service_income, sum(g.commission)::DECIMAL(18, 5) AS commission,
       (sum(g.origin_gmv) - sum(g.final_gmv))::DECIMAL(18, 2) AS return_gmv,
       sum(origin_orders - final_orders)::BIGINT AS return_orders,
       sum(g.final_gmv) / nullif(sum(g.origin_gmv), 0) AS final_rate,
       sum(g.commission) / nullif(sum(g.final_gmv), 0) AS commission_rate,
       sum(origin_orders - final_orders) / sum(origin_orders) AS return_rate,
       sum(g.final_gmv) FILTER (grain = unit) / nullif(sum(final_orders), 0) AS avg_price
FROM grains g
GROUP BY ALL
