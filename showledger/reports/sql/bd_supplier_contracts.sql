SELECT date_trunc('week', f.created_at)::DATE AS week_start, user_name AS bd_name,
       count(*) FILTER (f.status_code = 5) AS entered_count,
       count(*) FILTER (f.status_code = 5 AND contract IS NOT NULL AND contract <> '[]') AS contract_count
FROM supplier_firms f
JOIN staff_users u ON u.user_id = commerce
WHERE f.created_at IS NOT NULL AND user_name IS NOT NULL
GROUP BY ALL
