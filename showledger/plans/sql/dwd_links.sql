SELECT link_id, CASE WHEN by_anchor = 1 THEN product_id ELSE selected_product_id END AS product_id,
       item_id, activity_id, user_id,
       CASE status_code WHEN 0 THEN 'waiting' WHEN 1 THEN 'passed' WHEN 2 THEN 'refused'
            ELSE 'unknown' END AS link_status,
       by_anchor, created_at, updated_at
FROM item_links
