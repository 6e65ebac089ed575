WITH lines AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, false AS is_total, order_date, account_id, anchor_name, item_id,
           item_title, commission_rate, coalesce(service_rate, 0)::DECIMAL(10, 4) AS service_rate,
           min(amount) AS item_price,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS origin_gmv,
           coalesce(sum(amount) FILTER (valid), 0)::DECIMAL(18, 2) AS final_gmv,
           count(*) AS origin_orders,
           count(*) FILTER (valid) AS final_orders,
           (coalesce(sum(estimated_income) FILTER (valid), 0)
               + coalesce(sum(service_income) FILTER (valid), 0))::DECIMAL(18, 5) AS commission,
           coalesce(sum(amount) FILTER (settled), 0)::DECIMAL(18, 2) AS settled_gmv,
           (coalesce(sum(settlement_amount) FILTER (settled), 0)
               + coalesce(sum(leader_settlement) FILTER (settled), 0))::DECIMAL(18, 2) AS settled_income
    FROM live_orders
    WHERE line IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM lines
UNION ALL BY NAME
SELECT month_text, true AS is_total, sum(COLUMNS('_gmv$|_income$'))::DECIMAL(18, 2), sum(COLUMNS('_orders$'))::BIGINT,
       sum(commission)::DECIMAL(18, 5) AS commission
FROM lines
GROUP BY month_text
