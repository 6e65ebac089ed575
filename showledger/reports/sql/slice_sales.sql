WITH labelled AS (
    SELECT *, date_trunc(grain, order_date)::DATE AS period_start,
           channel || '(' || coalesce(CASE WHEN port = 'A' AND channel = 'recreation' THEN partner_id
                                           WHEN port = 'A' THEN account_id::VARCHAR
                                           ELSE port END, '-') || ')' AS seller_label
    FROM (SELECT unnest(['day', 'month']) AS grain, * FROM dws_slices)
)
SELECT grain, period_start, channel, seller_label, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2),
       sum(origin_orders)::BIGINT AS origin_orders,
       sum(estimated_income + service_income)::DECIMAL(18, 5) AS total_income
FROM labelled
GROUP BY grain, period_start, ROLLUP (channel, seller_label)
