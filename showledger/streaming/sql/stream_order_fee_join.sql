SELECT oid, account_id, o.cps_order_status, l.cps_order_status AS leader_status, activity_id,
       (o.estimated_income * 0.01)::DECIMAL(18, 2) AS estimated_income,
       (regimental_promotion_amount * 0.00001)::DECIMAL(18, 5) AS service_income,
       (coalesce(o.estimated_income * 0.01, 0) + coalesce(service_income, 0))::DECIMAL(18, 5) AS commission
FROM ods_orders o
JOIN ods_leader_orders l USING (oid)
