WITH polls AS (
    SELECT DISTINCT update_time::DATE + to_hours(unnest(range(0, 48, 2))) AS window_end
    FROM order_versions
), windows AS (
    SELECT window_end, window_end - to_hours(CASE WHEN hour(window_end) IN (8, 22) THEN 22 ELSE 4 END) AS window_begin
    FROM polls
)
SELECT window_end, window_begin, count(DISTINCT (oid, update_time)) AS version_count,
       count(DISTINCT oid) AS order_count,
       min(order_create_time) AS earliest_create, (earliest_create - INTERVAL 4 HOUR)::DATE AS rebuild_from
FROM windows
JOIN order_versions ON update_time BETWEEN window_begin AND window_end
GROUP BY window_end, window_begin
