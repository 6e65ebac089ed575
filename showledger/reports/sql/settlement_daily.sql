SELECT settlement_success_time::DATE AS settle_date, account_id, anchor_name,
       coalesce(sum(settlement_amount), 0)::DECIMAL(18, 2) AS settlement_amount,
       coalesce(sum(leader_settlement), 0)::DECIMAL(18, 2) AS leader_settlement
FROM dwd_orders
JOIN dim_accounts USING (account_id)
WHERE settlement_success_time IS NOT NULL AND line IN ('ecommerce', 'other')
GROUP BY ALL
