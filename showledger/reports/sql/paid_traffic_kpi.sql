WITH spending AS (
    SELECT strftime(serial_day, '%Y-%m') AS month_text, account_id, coalesce(sum(amount1), 0)::DECIMAL(18, 4) AS spend,
           coalesce(sum(amount2), 0)::DECIMAL(18, 4) AS ad_gmv
    FROM serial_dated_rows WHERE sheet = 'ad_spend' GROUP BY 1, 2
), awards AS (
    SELECT month_text, account_id, coalesce(sum(amount1), 0)::DECIMAL(18, 4) AS award
    FROM sheet_rows WHERE sheet = 'ad_award' GROUP BY ALL
), sold AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, account_id, sum(origin_gmv)::DECIMAL(18, 2) AS origin_gmv,
           sum(sum(final_gmv)) OVER (PARTITION BY month_text) AS company_gmv
    FROM dws_sales_daily GROUP BY month_text, account_id
), targets AS (
    SELECT month_text, sum(final_target) AS company_target FROM ods_targets WHERE anchor_name <> 'slices' GROUP BY ALL
), ratios AS (
    SELECT *, round(ad_gmv / nullif(spend - award, 0), 12) AS roi, ad_gmv / nullif(origin_gmv, 0) AS x
    FROM spending
    JOIN awards USING (month_text, account_id)
    JOIN sold USING (month_text, account_id)
    LEFT JOIN targets USING (month_text)
)
SELECT month_text, account_id, spend, award, ad_gmv, origin_gmv,
       CASE WHEN roi IS NULL THEN NULL WHEN roi < 6 THEN 0 WHEN roi < 8 THEN 0.8 WHEN roi < 10 THEN 1
            WHEN roi < 11 THEN 1.1 ELSE 1.2 END::DOUBLE AS roi_score,
       company_gmv / nullif(company_target, 0) AS target_score,
       round(CASE WHEN x IS NULL THEN NULL WHEN x < 0.2 THEN 1.5 WHEN x <= 0.3 THEN 1 + 50 * (x - 0.3) ^ 2
                  WHEN x <= 0.6 THEN 1 - (x - 0.3) ^ 2 / 0.09 ELSE 0 END, 6) AS share_score,
       0.6 * roi_score + 0.15 * target_score + 0.25 * share_score AS kpi
FROM ratios
