WITH base AS (
    SELECT anchor_name, order_create_time::DATE AS order_day, update_time::DATE AS update_day, valid,
           coalesce(amount::DECIMAL(28, 2) * (commission_rate + coalesce(service_rate, 0)) * 0.9, 0) AS gross,
           coalesce(estimated_income + coalesce(service_income, 0), 0) AS actual
    FROM live_orders
    WHERE (SELECT today FROM run_day) - order_create_time::DATE BETWEEN 15 AND 180
      AND biz_type <> 'plan' AND anchor_name IS NOT NULL
      AND oid NOT IN (SELECT oid FROM crawled_orders WHERE feed = 'fake_order' AND oid IS NOT NULL)
)
SELECT d.anchor_name, d.order_day, d.update_day, (d.update_day - d.order_day)::INT AS age_days,
       coalesce(sum(gross) FILTER (NOT valid AND b.update_day = d.update_day), 0)::DECIMAL(24, 6) AS invalid_income,
       coalesce(sum(gross) FILTER (valid OR b.update_day > d.update_day), 0)::DECIMAL(24, 6) AS valid_income,
       sum(actual)::DECIMAL(24, 6) AS actual_income
FROM (SELECT DISTINCT anchor_name, order_day, update_day FROM base) d
JOIN base b ON b.anchor_name = d.anchor_name AND b.order_day = d.order_day
GROUP BY ALL
