WITH classes AS (
    SELECT supplier_id, string_agg(caption, ',' ORDER BY caption) AS class_names
    FROM (SELECT supplier_id, unnest(class_ids) AS class_id FROM supplier_firms)
    JOIN ods_code_lists ON sheet = 'supplier_class' AND ref_id = class_id
    GROUP BY ALL
)
SELECT log_id, supplier_id, supplier_name, firm_type, class_names, audit_role, stage, audit_result, advice, audit_num,
       audit_time, contact_name, bd_name, reviewer, created_at AS submit_time
FROM numbered_reviews
JOIN dwd_suppliers ON target_kind = 'supplier' AND supplier_id = target_id
LEFT JOIN classes USING (supplier_id)
