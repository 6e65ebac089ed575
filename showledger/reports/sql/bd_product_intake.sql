WITH reviewed AS (
    SELECT product_id, strftime(reviewed_at, '%Y-%m') AS month_text, bd_name, status_code
    FROM ods_products
    LEFT JOIN dwd_suppliers USING (supplier_id)
    WHERE by_anchor = 0 AND reviewed_at IS NOT NULL
), roster AS (
    SELECT *, unnest((SELECT list(DISTINCT month_text) FROM reviewed)) AS month_text FROM bd_team_members
)
SELECT month_text, team, bd_name, count(product_id) AS product_count,
       count(*) FILTER (status_code = 11) AS stored_count, count(*) FILTER (status_code = 10) AS waiting_count,
       count(*) FILTER (status_code = 9) AS cost_failed,
       count(*) FILTER (status_code BETWEEN 9 AND 12) AS cost_reviewed,
       stored_count / greatest(product_count, 1) AS stored_rate,
       cost_failed / greatest(product_count, 1) AS cost_fail_rate
FROM roster
LEFT JOIN reviewed USING (month_text, bd_name)
GROUP BY month_text, team, ROLLUP (bd_name)
