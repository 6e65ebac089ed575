-- Per row: its text cells, whether each other cell is null, and the texts in its key and lists.
WITH cells(table_name, row_key, changed_at, texts, nulls, other_texts) AS (
    SELECT 'product_versions', product_id::VARCHAR, updated_at,
           [user_id, product_name, brand, mfr_name, class_codes, anchor_id, anchor_live, detail_text],
           [version_id IS NULL, supplier_id IS NULL, by_anchor IS NULL, is_sale IS NULL, settle_way IS NULL,
            status_code IS NULL, price_sale IS NULL, com_ratio IS NULL, wh_count IS NULL, reviewed_at IS NULL,
            created_at IS NULL], []
    FROM ods_products
    UNION ALL
    SELECT 'item_links', link_id::VARCHAR, updated_at, [item_id, activity_id, user_id],
           [by_anchor IS NULL, product_id IS NULL, selected_product_id IS NULL, selected_settle IS NULL,
            status_code IS NULL, created_at IS NULL], []
    FROM item_links
    UNION ALL
    SELECT 'supplier_firms', supplier_id::VARCHAR, updated_at, [supplier_name, firm_type, user_id, commerce, contract],
           [class_ids IS NULL, status_code IS NULL, created_at IS NULL], class_ids
    FROM supplier_firms
    UNION ALL
    SELECT 'action_log', log_id::VARCHAR, updated_at,
           [target_kind, user_id, taker_id, deny_type_1, deny_type_2, advice],
           [target_id IS NULL, act_code IS NULL, result_code IS NULL, special IS NULL, status_code IS NULL,
            created_at IS NULL], []
    FROM action_log
    UNION ALL
    SELECT 'staff_users', user_id, updated_at, [user_name, user_role, mobile],
           [status_code IS NULL, created_at IS NULL], [user_id]
    FROM staff_users
    UNION ALL
    SELECT 'shop_accounts', account_id::VARCHAR, greatest(updated_at, anchor_updated_at),
           [anchor_id, anchor_type, group_leader, specific_bd, specific_op, other_commission_belong],
           [status_code IS NULL, updated_at IS NULL, anchor_status IS NULL, line_code IS NULL,
            anchor_commission_rate IS NULL, organization_commission_rate IS NULL, anchor_updated_at IS NULL], []
    FROM shop_accounts
)
SELECT table_name, row_key, changed_at,
       (len([1 FOR t IN texts IF coalesce(t, '') = '']) + len([1 FOR n IN nulls IF n]))::INTEGER AS null_count,
       coalesce(list_sum([length(t) FOR t IN list_concat(texts, other_texts)]), 0)::BIGINT AS text_length
FROM cells
WHERE changed_at IS NOT NULL
