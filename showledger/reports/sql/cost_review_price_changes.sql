WITH rejections AS (
    SELECT product_id, string_agg(reviewer, ',' ORDER BY created_at NULLS FIRST, log_id) AS reviewers,
           list(grade ORDER BY created_at NULLS FIRST, log_id) AS grades
    FROM staff_product_reviews
    LEFT JOIN ods_code_lists ON sheet = 'review_cost' AND ref_id = deny_type_1
    WHERE result_code IN (9, 20, 25)
    GROUP BY ALL
), rejected AS (
    SELECT * FROM product_versions
    WHERE status_code IN (9, 20, 25)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at NULLS FIRST, version_id) = 1
)
SELECT product_id, p.by_anchor, reviewers,
       coalesce(r.price_sale, CASE WHEN p.status_code NOT IN (10, 11) THEN p.price_sale END) AS price_before,
       coalesce(r.com_ratio, CASE WHEN p.status_code NOT IN (10, 11) THEN p.com_ratio END) AS ratio_before,
       CASE WHEN p.status_code IN (1, 8, 9, 20, 25) THEN NULL ELSE p.price_sale END AS price_after,
       CASE WHEN p.status_code IN (1, 8, 9, 20, 25) THEN NULL ELSE p.com_ratio END AS ratio_after,
       grades[1] AS first_grade, CASE WHEN price_after IS NULL THEN grades[-1] END AS last_grade
FROM ods_products p
JOIN rejections USING (product_id)
LEFT JOIN rejected r USING (product_id)
WHERE p.by_anchor IN (0, 1)
