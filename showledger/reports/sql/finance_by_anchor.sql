WITH anchors AS (
    SELECT month_text, anchor_name, sum(origin_gmv) AS paid, sum(final_gmv) AS kept, sum(commission) AS earned
    FROM finance_detail
    WHERE NOT is_total AND anchor_name IS NOT NULL
    GROUP BY ALL
)
SELECT month_text, anchor_name IS NULL AS is_total, anchor_name, sum(paid)::DECIMAL(18, 2) AS origin_gmv,
       sum(kept)::DECIMAL(18, 2) AS final_gmv, sum(earned)::DECIMAL(18, 5) AS commission,
       sum(CASE WHEN kept = 0 THEN 0 ELSE paid::DOUBLE * earned / kept END) AS origin_commission
FROM anchors
GROUP BY month_text, ROLLUP (anchor_name)
