SELECT supplier_id, supplier_name,
       CASE WHEN firm_type IN ('dealer', 'manufacturer') THEN firm_type ELSE 'unknown' END AS firm_type,
       CASE f.status_code WHEN -1 THEN 'editing' WHEN 0 THEN 'waiting' WHEN 1 THEN 'first_failed'
            WHEN 2 THEN 'first_passed' WHEN 3 THEN 'second_failed' WHEN 4 THEN 'barred' WHEN 5 THEN 'approved'
            WHEN 13 THEN 'sent_back' WHEN 14 THEN 'returned' ELSE 'unknown' END AS supplier_status,
       c.user_name AS contact_name, c.mobile AS contact_mobile,
       CASE c.status_code WHEN 1 THEN 'active' WHEN 2 THEN 'disabled' ELSE 'unknown' END AS contact_status,
       commerce AS bd_id, b.user_name AS bd_name,
       CASE b.status_code WHEN 1 THEN 'active' WHEN 2 THEN 'disabled' ELSE 'unknown' END AS bd_status,
       f.created_at, f.updated_at
FROM supplier_firms f
LEFT JOIN staff_users c ON c.user_id = f.user_id
LEFT JOIN staff_users b ON b.user_id = f.commerce
