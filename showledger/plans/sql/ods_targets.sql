SELECT month_text, person AS anchor_name,
       (sum(coalesce(amount1, 0)) * 10000)::DECIMAL(18, 2) AS origin_target,
       (sum(coalesce(amount2, 0)) * 10000)::DECIMAL(18, 2) AS final_target
FROM sheet_rows
WHERE sheet = 'gmv_target' AND person IS NOT NULL AND regexp_full_match(month_text, '\d{4}-(0[1-9]|1[0-2])')
GROUP BY ALL
