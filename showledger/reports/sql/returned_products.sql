SELECT product_id, product_name, wh_count, supplier_name, bd_name,
       CASE status_code WHEN 14 THEN 'quality' ELSE 'cost' END AS return_kind, p.updated_at
FROM ods_products p
LEFT JOIN dwd_suppliers USING (supplier_id)
WHERE by_anchor = 0 AND is_sale = 1 AND status_code IN (14, 20)
  AND (p.created_at::DATE <= '2024-04-06'
       OR p.created_at::DATE > '2024-04-06' AND bd_name IS NOT NULL
          AND product_id IN (SELECT target_id FROM action_log
                             WHERE target_kind = 'product' AND act_code = 4 AND result_code = 11))
