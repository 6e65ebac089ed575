-- The true counts that the sketches estimate.
SELECT month_text, anchor_name, count(*) AS order_count, count(DISTINCT buyer_open_id) AS buyer_count,
       count(DISTINCT item_id) AS item_count
FROM (
    SELECT strftime(order_create_time - INTERVAL 4 HOUR, '%Y-%m') AS month_text,
           coalesce(anchor_name, 'unassigned') AS anchor_name, buyer_open_id, item_id
    FROM dwd_orders
    LEFT JOIN dim_accounts USING (account_id)
    WHERE order_create_time IS NOT NULL AND order_status <> 'invalid'
)
GROUP BY CUBE (month_text, anchor_name)
HAVING count(*) > 0
