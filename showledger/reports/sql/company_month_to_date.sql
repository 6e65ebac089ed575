SELECT *, final_gmv / nullif(origin_gmv, 0) AS final_rate, final_gmv / nullif(final_target, 0) AS attainment
FROM (
    SELECT coalesce(sum(d.origin_gmv), 0)::DECIMAL(18, 2) AS origin_gmv,
           coalesce(sum(d.final_gmv), 0)::DECIMAL(18, 2) AS final_gmv,
           coalesce(sum(d.income), 0) AS income,
           coalesce(sum(d.origin_gmv) FILTER (order_date = '2025-04-20'), 0)::DECIMAL(18, 2) AS yesterday_origin_gmv,
           coalesce(sum(d.final_gmv) FILTER (order_date = '2025-04-20'), 0)::DECIMAL(18, 2) AS yesterday_final_gmv,
           coalesce(sum(d.income) FILTER (order_date = '2025-04-20'), 0) AS yesterday_income,
           (SELECT coalesce(sum(t.final_target), 0) FROM ods_targets t WHERE month_text = '2025-04')::DECIMAL(18, 2)
               AS final_target
    FROM company_daily d
)
