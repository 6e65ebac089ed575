WITH verdicts AS (
    SELECT r.created_at::DATE - dayofweek(r.created_at)::INT AS week_start, product_id, sourcing, reviewer,
           CASE WHEN sourcing = 'bd' THEN bd_name ELSE a.user_name END AS owner_name,
           result_code IN (10, 22) AS passed,
           lag(log_id) OVER history IS NULL AS is_first, lead(log_id) OVER history IS NULL AS is_last
    FROM staff_product_reviews r
    JOIN dwd_products USING (product_id)
    LEFT JOIN dwd_suppliers USING (supplier_id)
    LEFT JOIN staff_users a ON a.user_id = coalesce(anchor_live, anchor_id)
    WHERE r.created_at IS NOT NULL AND (result_code IN (9, 10, 22, 25) OR result_code = 20 AND act_code <> 3)
    WINDOW history AS (PARTITION BY product_id, week_start ORDER BY r.created_at, log_id)
)
SELECT week_start, sourcing, owner_name, reviewer, count(DISTINCT product_id) AS product_count,
       count(*) FILTER (is_first AND NOT passed) AS first_failed, count(*) FILTER (is_last AND passed) AS last_passed,
       first_failed / product_count AS first_fail_rate, last_passed / product_count AS last_pass_rate
FROM verdicts
GROUP BY week_start, sourcing, owner_name, reviewer
