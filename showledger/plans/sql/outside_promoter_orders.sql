-- Orders of outside promoters in slice campaigns with their port.
SELECT l.*, promotion_id AS account_id, caption AS port, 0 AS estimated_income
FROM dwd_leader_orders l
JOIN ods_code_lists ON sheet = 'slice_activity' AND ref_id = activity_id
WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT account_id FROM ods_slice_periods)
