-- The figures of every day and account are summed anew at its close and at each poll that names one of its orders.
WITH fees AS (
    SELECT oid, fetched_at, update_time, arrival_no, regimental_promotion_amount * 0.00001 AS fee FROM leader_versions
), direct AS (
    SELECT *, (order_create_time - INTERVAL 4 HOUR)::DATE AS order_date
    FROM order_versions
    WHERE oid NOT IN (SELECT oid FROM latest_crawled_lines
                      WHERE feed IN ('commission_income', 'recreation') AND order_create_time IS NOT NULL)
), members AS (
    SELECT DISTINCT order_date, account_id, oid, order_date + INTERVAL 50 HOUR AS closes_at
    FROM direct JOIN dim_accounts USING (account_id)
    WHERE order_date IS NOT NULL AND coalesce(line, 'other') IN ('ecommerce', 'other')
), all_polls AS (
    SELECT oid, fetched_at FROM cps_orders UNION SELECT oid, fetched_at FROM leader_orders
), moments AS (
    SELECT DISTINCT order_date, account_id, unnest([closes_at, greatest(closes_at, fetched_at)]) AS moment
    FROM members JOIN all_polls USING (oid)
), states AS (
    SELECT m.order_date, m.account_id, closes_at, moment, cps_order_status, order_trade_amount * 0.01 AS amount,
           coalesce(product.estimated_income * 0.01, 0) + coalesce(fee, 0) AS commission,
           v.update_time IS NOT NULL AND v.order_date = m.order_date AND v.account_id = m.account_id AS counts
    FROM members m
    JOIN moments USING (order_date, account_id)
    LEFT JOIN direct v ON v.oid = m.oid AND v.fetched_at <= moment
    LEFT JOIN fees f ON f.oid = m.oid AND f.fetched_at <= moment
    QUALIFY row_number() OVER (
        PARTITION BY m.order_date, m.account_id, moment, m.oid
        ORDER BY v.update_time DESC NULLS LAST, v.arrival_no DESC, f.update_time DESC NULLS LAST, f.arrival_no DESC) = 1
), figures AS (
    SELECT order_date, account_id, moment,
           CASE WHEN closes_at > (SELECT max(fetched_at) FROM all_polls) THEN 'open'
                WHEN moment = closes_at THEN 'close' ELSE 'adjustment' END AS entry_kind,
           count(*) FILTER (counts) AS orders,
           coalesce(sum(amount) FILTER (counts), 0) AS paid,
           coalesce(sum(amount) FILTER (counts AND cps_order_status IS DISTINCT FROM 80), 0) AS kept,
           coalesce(sum(commission) FILTER (counts), 0) AS earned
    FROM states
    GROUP BY order_date, account_id, moment, closes_at
)
SELECT order_date, account_id, entry_kind, CASE WHEN entry_kind <> 'open' THEN moment END AS posted_at,
       orders - lag(orders, 1, 0) OVER timeline AS origin_orders,
       (paid - lag(paid, 1, 0) OVER timeline)::DECIMAL(18, 2) AS origin_gmv,
       (kept - lag(kept, 1, 0) OVER timeline)::DECIMAL(18, 2) AS final_gmv,
       (earned - lag(earned, 1, 0) OVER timeline)::DECIMAL(18, 5) AS commission
FROM figures
WINDOW timeline AS (PARTITION BY order_date, account_id ORDER BY moment)
QUALIFY origin_orders <> 0 OR origin_gmv <> 0 OR final_gmv <> 0 OR commission <> 0
