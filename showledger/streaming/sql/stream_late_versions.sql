WITH usable AS (
    SELECT oid, update_time, fetched_at, min(fetched_at) OVER (PARTITION BY oid, update_time) AS first_poll
    FROM order_versions
    WHERE update_time <= fetched_at
), newest AS (
    SELECT fetched_at, max(update_time) AS update_time FROM usable GROUP BY ALL
), polls AS (
    SELECT fetched_at, count(*) AS row_count,
           (SELECT max(update_time) FROM newest n WHERE n.fetched_at < p.fetched_at) - INTERVAL 22 HOUR AS horizon
    FROM cps_orders p
    GROUP BY fetched_at
), judged AS (
    SELECT *, oid IS NOT NULL AND (update_time < horizon) IS NOT TRUE AS is_timely
    FROM polls LEFT JOIN usable USING (fetched_at)
)
SELECT fetched_at, horizon, row_count,
       count(DISTINCT (oid, update_time)) FILTER (is_timely AND first_poll = fetched_at) AS on_time_count,
       count(*) FILTER (is_timely) - on_time_count AS repeat_count,
       count(*) FILTER (update_time < horizon) AS late_count,
       row_count - count(oid) AS unusable_count
FROM judged
GROUP BY fetched_at, horizon, row_count
