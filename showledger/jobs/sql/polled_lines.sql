-- Every line of both order feeds with its version.
SELECT 'cps' AS feed, fetched_at::DATE AS fetch_day, oid, update_time, arrival_no FROM order_versions
UNION ALL
SELECT 'cps', fetched_at::DATE, oid, NULL, arrival_no FROM cps_orders WHERE oid IS NULL
UNION ALL
SELECT 'leader', fetched_at::DATE, oid, update_time, arrival_no FROM leader_versions
UNION ALL
SELECT 'leader', fetched_at::DATE, oid, NULL, arrival_no FROM leader_orders WHERE oid IS NULL
