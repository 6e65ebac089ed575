WITH handovers AS (
    SELECT target_id AS supplier_id, user_id, taker_id, created_at::DATE AS day,
           lag(created_at::DATE) OVER timeline AS day_before, lead(log_id) OVER timeline IS NULL AS is_last
    FROM action_log
    WHERE target_kind = 'handover' AND created_at IS NOT NULL AND target_id IN (SELECT supplier_id FROM supplier_firms)
    WINDOW timeline AS (PARTITION BY target_id ORDER BY created_at, log_id)
), periods AS (
    SELECT f.supplier_id, CASE WHEN taker_id = commerce THEN day ELSE DATE '2000-01-01' END AS start_date,
           DATE '2099-12-31' AS end_date, commerce AS bd_id
    FROM supplier_firms f
    LEFT JOIN handovers h ON h.supplier_id = f.supplier_id AND is_last
    UNION ALL
    SELECT supplier_id, coalesce(day_before, DATE '2000-01-01'), day - 1, user_id FROM handovers
)
SELECT p.*, user_name AS bd_name
FROM periods p
LEFT JOIN staff_users ON user_id = bd_id
WHERE end_date >= start_date
