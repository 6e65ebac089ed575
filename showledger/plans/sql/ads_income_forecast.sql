WITH days AS (
    SELECT order_date, anchor_name, ((SELECT today FROM run_day) - order_date)::INT AS age_days,
           sum(commission)::DECIMAL(18, 5) AS current_income
    FROM dws_sales_daily
    WHERE anchor_name <> 'unassigned'
      AND order_date >= (SELECT date_trunc('month', today - 1) FROM run_day)
      AND order_date < (SELECT today FROM run_day)
    GROUP BY order_date, anchor_name
), rated AS (
    SELECT *,
           coalesce(
               (SELECT sum(actual_income) / nullif(sum(valid_income), 0) FROM ads_invalidation_curve c
                WHERE c.age_days = d.age_days AND c.anchor_name = d.anchor_name),
               (SELECT sum(actual_income) / nullif(sum(valid_income), 0) FROM ads_invalidation_curve c
                WHERE c.age_days = d.age_days)) AS profit_rate,
           coalesce(
               (SELECT arg_min(amount1, row_id) FROM sheet_rows JOIN dim_accounts a USING (account_id)
                WHERE sheet = 'special_rate' AND amount1 IS NOT NULL AND sheet_date = d.order_date
                  AND a.anchor_name = d.anchor_name),
               (SELECT first(organization_rate ORDER BY account_id) FROM dim_accounts a
                WHERE a.anchor_name = d.anchor_name AND coalesce(line, 'other') IN ('ecommerce', 'other'))) AS share
    FROM days d
)
SELECT * EXCLUDE (share), current_income * profit_rate AS predict_income, predict_income * share AS agency_income
FROM rated
