WITH RECURSIVE anchors AS (
    SELECT anchor_id, first(other_commission_belong ORDER BY account_id) AS mentor_id,
           coalesce(sum(final_gmv), 0) AS own_gmv
    FROM shop_accounts
    LEFT JOIN dws_sales_daily USING (account_id)
    WHERE anchor_id IS NOT NULL
    GROUP BY ALL
), chains AS (
    SELECT mentor_id AS reached, [anchor_id] AS passed, own_gmv FROM anchors WHERE mentor_id <> anchor_id
    UNION ALL
    SELECT mentor_id, list_append(passed, anchor_id), c.own_gmv
    FROM chains c
    JOIN anchors ON anchor_id = reached
    WHERE NOT list_contains(list_append(passed, anchor_id), mentor_id)
)
SELECT anchor_id, count(reached) AS downline_count, coalesce(max(len(passed)), 0)::INT AS downline_depth,
       a.own_gmv::DECIMAL(18, 2) AS own_gmv, coalesce(sum(c.own_gmv), 0)::DECIMAL(18, 2) AS downline_gmv
FROM anchors a
LEFT JOIN chains c ON reached = anchor_id
GROUP BY ALL
