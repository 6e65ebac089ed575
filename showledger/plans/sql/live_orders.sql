-- Dated orders of the live accounts that did not come from a clip, with their business day and account terms.
SELECT o.*, (order_create_time - INTERVAL 4 HOUR)::DATE AS order_date, anchor_name, line, organization_rate,
       order_status <> 'invalid' AS valid, order_status = 'settled' AS settled
FROM dwd_orders o
JOIN dim_accounts USING (account_id)
WHERE order_create_time IS NOT NULL AND coalesce(line, 'other') IN ('ecommerce', 'other')
  AND oid NOT IN (SELECT oid FROM dwd_recreation_orders)
  AND oid NOT IN (SELECT oid FROM dwd_commission_orders)
