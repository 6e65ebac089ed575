WITH network AS (
    SELECT o.* REPLACE (CASE WHEN o.order_status <> 'invalid' THEN m.service_income END AS service_income),
           coalesce(mcn_id, '-') AS mcn_id,
           CASE WHEN o.oid IN (SELECT oid FROM staff_account_orders) THEN 'A'
                WHEN o.account_id NOT IN (SELECT account_id FROM ods_slice_periods) THEN 'B' END AS port
    FROM dwd_orders o
    LEFT JOIN dwd_mcn_orders m ON m.oid = o.oid
    WHERE o.account_id IN (SELECT account_id FROM dim_accounts WHERE line = 'slice' AND anchor_type = 'mcn')
), channels AS (
    SELECT 'mcn' AS channel, * REPLACE (CASE WHEN port = 'A' THEN estimated_income END AS estimated_income)
    FROM network WHERE port IS NOT NULL
    UNION ALL BY NAME
    SELECT 'recreation' AS channel, * FROM recreation_channel_orders
    UNION ALL BY NAME
    SELECT 'slicer' AS channel, 'A' AS port, * FROM staff_account_orders
    WHERE oid NOT IN (SELECT oid FROM dwd_recreation_orders)
      AND account_id NOT IN (SELECT account_id FROM dim_accounts WHERE anchor_type = 'mcn')
    UNION ALL BY NAME
    SELECT 'slicer' AS channel, * FROM outside_promoter_orders
)
SELECT (order_create_time - INTERVAL 4 HOUR)::DATE AS order_date, channel, port, account_id,
       coalesce(mcn_id, author_id) AS partner_id, item_id, item_title,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS origin_gmv,
       coalesce(sum(amount) FILTER (order_status <> 'invalid'), 0)::DECIMAL(18, 2) AS final_gmv,
       count(*) AS origin_orders,
       count(*) FILTER (order_status <> 'invalid') AS final_orders,
       count(*) FILTER (order_status <> 'invalid' AND send_status = 'sent') AS sent_orders,
       count(*) FILTER (send_time BETWEEN '2025-04-20 10:00:00' AND '2025-04-21 10:00:00') AS sent_yesterday,
       coalesce(sum(estimated_income), 0)::DECIMAL(18, 2) AS estimated_income,
       coalesce(sum(service_income), 0)::DECIMAL(18, 5) AS service_income
FROM channels
WHERE order_create_time IS NOT NULL
GROUP BY ALL
