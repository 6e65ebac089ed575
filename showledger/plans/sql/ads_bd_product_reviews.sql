SELECT log_id, product_id, product_name, brand, caption AS product_category, audit_type, audit_role, stage,
       audit_result, advice, audit_num, audit_time, supplier_name, contact_name, bd_name, reviewer,
       p.created_at AS submit_time
FROM numbered_reviews
JOIN dwd_products p ON target_kind = 'product' AND product_id = target_id AND sourcing = 'bd'
LEFT JOIN dwd_suppliers USING (supplier_id)
LEFT JOIN ods_code_lists ON sheet = 'category' AND ref_id = first_class
