SELECT product_id, CASE by_anchor WHEN 0 THEN 'bd' ELSE 'anchor' END AS sourcing,
       CASE by_anchor WHEN 0 THEN supplier_id END AS supplier_id,
       user_id, product_name, brand, mfr_name,
       string_split(class_codes, ',')[1] AS first_class, string_split(class_codes, ',')[-1] AS last_class,
       anchor_id, anchor_live,
       CASE WHEN status_code BETWEEN -1 AND 14
            THEN ['editing', 'waiting', 'first_failed', 'first_passed', 'quality_failed', 'quality_barred',
                  'quality_passed', 'cost_waiting', 'special_failed', 'special_passed', 'cost_failed', 'cost_passed',
                  'stored', 'store_refused', 'sent_back', 'returned'][status_code + 2]
            ELSE 'unknown' END AS product_status,
       price_sale, com_ratio, created_at, updated_at
FROM ods_products
WHERE by_anchor IN (0, 1)
