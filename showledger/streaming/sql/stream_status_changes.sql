WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT oid, arrival_no, fetched_at, cps_order_status, update_time FROM order_versions)
    QUALIFY update_time IS NOT DISTINCT FROM max(update_time) OVER (PARTITION BY oid ORDER BY arrival_no)
)
SELECT oid, arrival_no, fetched_at, row_number() OVER history = 1 AS is_first,
       lag(cps_order_status) OVER history AS old_status, cps_order_status AS new_status,
       lag(update_time) OVER history AS old_update_time, update_time
FROM accepted
WINDOW history AS (PARTITION BY oid ORDER BY arrival_no)
QUALIFY is_first OR old_status IS DISTINCT FROM new_status
