SELECT product_id, version_id, supplier_id, nullif(user_id, '') AS user_id, by_anchor,
       nullif(COLUMNS(['product_name', 'brand', 'mfr_name', 'class_codes', 'anchor_id', 'anchor_live']), ''),
       is_sale, settle_way, status_code, price_sale, com_ratio, wh_count, nullif(detail_text, '') AS detail_text,
       reviewed_at, created_at, updated_at
FROM product_versions
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, version_id DESC) = 1
