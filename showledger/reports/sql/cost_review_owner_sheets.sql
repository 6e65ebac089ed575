SELECT product_id, c.by_anchor, product_name,
       CASE WHEN c.by_anchor = 0 THEN bd_name
            ELSE coalesce((SELECT arg_min(caption, row_id) FROM sheet_rows
                           WHERE sheet = 'submitter_alias' AND person <> '' AND caption IS NOT NULL
                             AND contains(user_name, person)), user_name) END AS owner_name,
       price_before, ratio_before, price_after, ratio_after
FROM cost_review_price_changes c
JOIN ods_products p USING (product_id)
LEFT JOIN dwd_suppliers USING (supplier_id)
LEFT JOIN staff_users USING (user_id)
