WITH happenings (product_id, happened_at, kind, id, user_id) AS (
    SELECT target_id, created_at, 1, log_id, user_id
    FROM action_log WHERE target_kind = 'product' AND result_code <> 20 AND act_code <> 15
    UNION ALL
    SELECT product_id, updated_at, 2, version_id, editor_id FROM product_versions
), waits AS (
    SELECT h.user_id, happened_at,
           (epoch_us(happened_at) - epoch_us(coalesce(lag(happened_at) OVER history, created_at))) // 1000000 AS wait
    FROM happenings h
    LEFT JOIN ods_products USING (product_id)
    WHERE product_id IS NOT NULL AND happened_at IS NOT NULL
    WINDOW history AS (PARTITION BY product_id ORDER BY happened_at, kind, id)
)
SELECT strftime(happened_at, '%Y-%m') AS month_text, user_name AS reviewer, count(*) AS audit_count,
       count(*) FILTER (wait <= 86400) AS within_day, within_day / audit_count AS within_day_rate,
       avg(wait) / 3600 AS avg_hours
FROM waits
JOIN staff_users USING (user_id)
WHERE user_role = 'cost'
GROUP BY month_text, reviewer
