WITH periods AS (
    SELECT *, date_trunc(unit, order_date)::DATE AS period_start
    FROM (SELECT unnest(['day', 'month']) AS unit, * FROM dws_sales_daily)
), grains AS (
    SELECT unit || '_item' AS grain, * FROM periods
    UNION ALL
    SELECT unit, * REPLACE (NULL AS account_id, NULL AS item_id, NULL AS item_title) FROM periods
)
SELECT grain, period_start, anchor_name, account_id, item_id, item_title,
       sum(g.origin_gmv)::DECIMAL(18, 2) AS origin_gmv, sum(g.final_gmv)::DECIMAL(18, 2) AS final_gmv,
       sum(g.commission)::DECIMAL(18, 5) AS commission, sum(origin_orders - final_orders)::BIGINT AS return_orders,
       sum(g.final_gmv) / nullif(sum(g.origin_gmv), 0) AS final_rate,
       sum(g.commission) / nullif(sum(g.final_gmv), 0) AS commission_rate,
       sum(origin_orders - final_orders) / sum(origin_orders) AS return_rate,
       sum(g.final_gmv) / nullif(sum(final_orders), 0) AS avg_price
FROM grains g
GROUP BY ALL
