WITH best AS (
    SELECT item_id, product_id
    FROM dwd_links
    WHERE link_status = 'passed' AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY by_anchor NULLS FIRST, updated_at DESC NULLS LAST, link_id DESC) = 1
), periods AS (
    SELECT b.item_id, coalesce(start_date, DATE '2000-01-01') AS start_date,
           coalesce(end_date, DATE '2099-12-31') AS end_date, b.product_id, product_name, last_class,
           CASE WHEN b.product_id IS NOT NULL THEN s.bd_name
                ELSE (SELECT max(o.bd_name) FROM ods_item_owners o
                      WHERE o.item_id = b.item_id AND order_date >= DATE '2023-11-01') END AS bd_name,
           p.created_at AS product_submit_at
    FROM best b
    LEFT JOIN dwd_products p ON p.product_id = b.product_id
    LEFT JOIN dwd_supplier_periods s ON s.supplier_id = p.supplier_id
    UNION ALL
    SELECT item_id, order_date, order_date, NULL, NULL, NULL, bd_name, NULL
    FROM ods_item_owners o
    WHERE bd_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dwd_links l WHERE l.item_id = o.item_id)
), listed AS (
    SELECT item_id, item_category
    FROM dwd_listings
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY apply_time DESC NULLS LAST, activity_id DESC) = 1
)
SELECT item_id, start_date, end_date, product_id, product_name, coalesce(item_category, caption) AS item_category,
       bd_name, product_submit_at
FROM periods
LEFT JOIN listed USING (item_id)
LEFT JOIN ods_code_lists ON sheet = 'category' AND ref_id = last_class
