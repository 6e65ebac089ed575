WITH dominant AS (
    SELECT (order_create_time - INTERVAL 4 HOUR)::DATE AS order_date, item_id, account_id, commission_rate, service_rate
    FROM dwd_orders
    GROUP BY order_date, item_id, account_id, commission_rate, service_rate
    QUALIFY row_number() OVER (
        PARTITION BY order_date, item_id
        ORDER BY coalesce(sum(amount), 0) DESC, account_id NULLS LAST, commission_rate NULLS LAST,
                 service_rate NULLS LAST) = 1
), newest AS (
    SELECT * FROM dwd_links
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, link_id DESC) = 1
)
SELECT order_date, account_id, item_id, item_title, s.anchor_name, final_gmv,
       coalesce(commission_rate, 0)::DECIMAL(10, 4) AS commission_rate,
       coalesce(service_rate, 0)::DECIMAL(10, 4) AS service_rate, by_anchor, link_status
FROM dws_sales_daily s
JOIN dim_accounts USING (account_id)
LEFT JOIN dominant USING (order_date, item_id, account_id)
LEFT JOIN newest USING (item_id)
WHERE final_gmv > 1000 AND anchor_status IS DISTINCT FROM 'ended'
