SELECT date_trunc('week', reviewed_at)::DATE AS week_start, bd_name, caption AS category_name,
       count(*) FILTER (status_code = 11) AS stored_count, count(*) FILTER (status_code = 10) AS waiting_count
FROM ods_products
JOIN dwd_suppliers USING (supplier_id)
LEFT JOIN ods_code_lists ON sheet = 'category' AND ref_id = string_split(class_codes, ',')[1]
WHERE by_anchor = 0 AND status_code IN (10, 11) AND reviewed_at IS NOT NULL AND bd_name IS NOT NULL
GROUP BY ALL
