WITH live_anchors AS (
    SELECT anchor_name, nullif(arg_min_null(mentor, account_id), anchor_name) AS taught_by
    FROM dim_accounts
    WHERE anchor_name IS NOT NULL AND line IN ('special', 'ecommerce', 'other')
    GROUP BY anchor_name
), members AS (
    SELECT anchor_name,
           CASE WHEN anchor_name IN (SELECT taught_by FROM live_anchors) THEN 'mentor'
                WHEN taught_by IS NOT NULL THEN 'team' ELSE 'others' END AS segment_kind, taught_by
    FROM live_anchors
    UNION ALL
    SELECT 'slices', 'slices', NULL
), figures AS (
    SELECT m.*, sold, earned,
           (SELECT sum(final_target) FROM ods_targets t WHERE month_text = '2025-04' AND t.anchor_name = m.anchor_name)
               AS wanted
    FROM members m
    LEFT JOIN (SELECT project, is_slice, sum(final_gmv) AS sold, sum(income) AS earned FROM company_daily GROUP BY ALL)
      ON project = anchor_name AND is_slice = (segment_kind = 'slices')
)
SELECT segment_kind, CASE segment_kind WHEN 'mentor' THEN anchor_name WHEN 'team' THEN taught_by END AS segment_name,
       coalesce(sum(sold), 0)::DECIMAL(18, 2) AS final_gmv, coalesce(sum(wanted), 0)::DECIMAL(18, 2) AS final_target,
       coalesce(sum(sold), 0) / nullif(sum(wanted), 0) AS attainment, coalesce(sum(earned), 0) AS income
FROM figures
GROUP BY ALL
