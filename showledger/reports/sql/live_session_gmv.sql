WITH credited AS (
    SELECT session_id, s.account_id, live_name, start_time, end_time, live_anchor AS anchor_names,
           live_staff AS staff_names, live_operate AS operator_names, count(*) AS order_count,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS final_gmv,
           (coalesce(sum(estimated_income), 0) + coalesce(sum(service_income), 0))::DECIMAL(18, 5) AS commission
    FROM live_sessions s
    JOIN dwd_orders o ON o.account_id = s.account_id AND order_create_time BETWEEN start_time AND end_time
    WHERE feed = 'plan' AND status_code = 1 AND order_status <> 'invalid'
      AND item_id IN (SELECT item_id FROM dws_sales_owned WHERE bd_name IS NOT NULL OR product_id IS NOT NULL)
    GROUP BY ALL
)
SELECT session_id, account_id, live_name, start_time, end_time,
       list_aggregate([coalesce(users[id], id) FOR id IN string_split(nullif(COLUMNS('_names$'), ''), ',')],
                      'string_agg', ','),
       order_count, final_gmv, commission
FROM (SELECT *, (SELECT map(list(user_id), list(user_name)) FROM staff_users) AS users FROM credited)
