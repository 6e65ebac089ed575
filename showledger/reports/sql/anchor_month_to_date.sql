SELECT *, yesterday_final_gmv / nullif(yesterday_origin_gmv, 0) AS yesterday_final_rate,
       final_gmv / nullif(origin_gmv, 0) AS final_rate, final_gmv / nullif(final_target, 0) AS attainment
FROM (
    SELECT anchor_name,
           coalesce(sum(last_origin_gmv), 0)::DECIMAL(18, 2) AS yesterday_origin_gmv,
           coalesce(sum(last_final_gmv), 0)::DECIMAL(18, 2) AS yesterday_final_gmv,
           coalesce(sum(last_commission), 0)::DECIMAL(18, 5) AS yesterday_commission,
           coalesce(sum(last_origin_orders), 0)::BIGINT AS yesterday_origin_orders,
           coalesce(sum(last_final_orders), 0)::BIGINT AS yesterday_final_orders,
           coalesce(sum(COLUMNS(['origin_gmv', 'final_gmv'])), 0)::DECIMAL(18, 2),
           coalesce(sum(commission), 0)::DECIMAL(18, 5) AS commission,
           coalesce(sum(COLUMNS(['origin_orders', 'final_orders'])), 0)::BIGINT,
           coalesce(sum(final_target), 0)::DECIMAL(18, 2) AS final_target
    FROM anchor_month_entries
    GROUP BY ROLLUP (anchor_name)
    HAVING count(*) > 0
)
