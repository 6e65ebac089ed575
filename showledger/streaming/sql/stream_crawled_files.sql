SELECT feed, file_path, count(*) AS line_count, count(DISTINCT oid) AS order_count,
       count(*) - count(oid) AS keyless_count, count(DISTINCT oid) FILTER (is_current) AS current_count
FROM (SELECT *, arrival_no = max(arrival_no) OVER (PARTITION BY feed, oid) AS is_current FROM crawled_orders)
GROUP BY ALL
