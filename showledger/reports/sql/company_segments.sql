WITH segmented AS (
    SELECT d.*, order_date = '2025-04-20' AS last_day,
           CASE WHEN is_slice THEN 'slices'
                WHEN project IN (SELECT mentor FROM lowest_accounts WHERE mentor <> anchor_name) THEN 'mentor'
                WHEN a.mentor <> project THEN 'apprentices'
                ELSE 'others' END AS segment,
           a.mentor AS taught_by
    FROM company_daily d
    LEFT JOIN lowest_accounts a ON anchor_name = project
)
SELECT segment, CASE segment WHEN 'mentor' THEN project WHEN 'apprentices' THEN taught_by END AS mentor,
       sum(COLUMNS('_gmv$'))::DECIMAL(18, 2), sum(s.income) AS income,
       coalesce(sum(s.origin_gmv) FILTER (last_day), 0)::DECIMAL(18, 2) AS yesterday_origin_gmv,
       coalesce(sum(s.final_gmv) FILTER (last_day), 0)::DECIMAL(18, 2) AS yesterday_final_gmv,
       coalesce(sum(s.income) FILTER (last_day), 0) AS yesterday_income,
       sum(s.final_gmv) / nullif(sum(s.origin_gmv), 0) AS final_rate
FROM segmented s
GROUP BY segment, mentor
