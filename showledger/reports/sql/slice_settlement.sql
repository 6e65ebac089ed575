WITH channels AS (
    SELECT 'recreation' AS channel, * FROM recreation_channel_orders
    UNION ALL BY NAME
    SELECT 'slicer' AS channel, 'A' AS port, * FROM staff_account_orders
    WHERE oid NOT IN (SELECT oid FROM dwd_recreation_orders)
    UNION ALL BY NAME
    SELECT 'slicer' AS channel, * FROM outside_promoter_orders
    UNION ALL BY NAME
    SELECT 'mcn' AS channel, 'MCN' AS port, o.order_status, o.settlement_success_time, m.service_income
    FROM dwd_orders o
    LEFT JOIN dwd_mcn_orders m USING (oid)
    WHERE o.account_id IN (SELECT account_id FROM dim_accounts WHERE anchor_type = 'mcn')
)
SELECT grain, date_trunc(grain, settlement_success_time)::DATE AS period_start, channel, port, count(*) AS order_count,
       coalesce(sum(c.estimated_income), 0)::DECIMAL(18, 2) AS estimated_income,
       coalesce(sum(c.service_income), 0)::DECIMAL(18, 5) AS service_income,
       (coalesce(sum(c.estimated_income), 0) + coalesce(sum(c.service_income), 0))::DECIMAL(18, 5) AS total_income
FROM (SELECT unnest(['day', 'month']) AS grain, * FROM channels) c
WHERE order_status = 'settled' AND settlement_success_time IS NOT NULL
GROUP BY ALL
