WITH summed AS (
    SELECT order_date, account_id, item_id, item_title, coalesce(anchor_name, 'unassigned') AS anchor_name,
           min(order_create_time) AS first_sell_at,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS origin_gmv,
           count(*) AS origin_orders,
           coalesce(sum(item_num), 0)::BIGINT AS origin_units,
           coalesce(sum(amount) FILTER (valid), 0)::DECIMAL(18, 2) AS final_gmv,
           count(*) FILTER (valid) AS final_orders,
           coalesce(sum(item_num) FILTER (valid), 0)::BIGINT AS final_units,
           count(*) FILTER (valid AND send_status = 'sent') AS sent_orders,
           count(*) FILTER (send_time BETWEEN '2025-04-20 04:00:00' AND '2025-04-21 04:00:00') AS sent_yesterday,
           coalesce(sum(estimated_income), 0)::DECIMAL(18, 2) AS estimated_income,
           coalesce(sum(service_income), 0)::DECIMAL(18, 5) AS service_income,
           sum(coalesce(o.estimated_income, 0) + coalesce(o.service_income, 0))::DECIMAL(18, 5) AS commission,
           coalesce(sum(amount) FILTER (settled), 0)::DECIMAL(18, 2) AS settled_gmv,
           count(*) FILTER (settled) AS settled_orders,
           coalesce(sum(settlement_amount) FILTER (settled), 0)::DECIMAL(18, 2) AS settled_income,
           coalesce(sum(leader_settlement) FILTER (settled), 0)::DECIMAL(18, 2) AS settled_service,
           organization_rate
    FROM live_orders o
    GROUP BY ALL
)
SELECT * EXCLUDE (organization_rate),
       commission::DOUBLE * coalesce(
           (SELECT arg_min(amount1, row_id) FROM sheet_rows r
            WHERE sheet = 'special_rate' AND amount1 IS NOT NULL AND sheet_date = s.order_date
              AND r.account_id = s.account_id),
           organization_rate) AS income
FROM summed s
