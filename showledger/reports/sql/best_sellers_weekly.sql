SELECT *, final_gmv / nullif(origin_gmv, 0) AS final_rate,
       coalesce(commission / nullif(final_gmv, 0), 0) AS commission_rate
FROM (
    SELECT date_trunc('week', order_date)::DATE AS week_start, item_id, item_title, anchor_name, bd_name,
           sum(COLUMNS('_gmv$'))::DECIMAL(18, 2), sum(commission)::DECIMAL(18, 5) AS commission
    FROM dws_sales_owned
    GROUP BY ALL
)
