WITH pairs AS (
    SELECT a.item_id, count(*) AS overlap_pairs, min(greatest(a.start_date, b.start_date)) AS first_day,
           max(least(a.end_date, b.end_date)) AS last_day
    FROM dwd_item_periods a
    JOIN dwd_item_periods b ON a.item_id = b.item_id AND (a.start_date, a.end_date) < (b.start_date, b.end_date)
                           AND b.start_date <= a.end_date
    GROUP BY ALL
), repeats AS (
    SELECT item_id, count(*) - 1 AS extra_rows, (count(*) - 1) * origin_gmv AS extra_gmv
    FROM dws_sales_owned
    GROUP BY order_date, account_id, item_id, item_title, origin_gmv
)
SELECT item_id, overlap_pairs, first_day, last_day, coalesce(sum(extra_rows), 0)::BIGINT AS extra_rows,
       coalesce(sum(extra_gmv), 0)::DECIMAL(18, 2) AS extra_gmv
FROM pairs
LEFT JOIN repeats USING (item_id)
GROUP BY ALL
