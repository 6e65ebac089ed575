WITH apprentices AS (
    SELECT DISTINCT anchor_name FROM dim_accounts WHERE mentor IS NOT NULL AND anchor_name IS NOT NULL
), placed AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, *
    FROM dws_sales_owned WHERE bd_name IS NOT NULL AND origin_gmv >= 200
), covered AS (
    SELECT week_start, bd_name, count(DISTINCT anchor_name) AS reached
    FROM placed JOIN apprentices USING (anchor_name) WHERE origin_gmv > 200 GROUP BY ALL
)
SELECT *, covered_count / greatest(apprentice_count, 1) AS cover_rate
FROM (
    SELECT week_start, bd_name, anchor_name, count(DISTINCT product_id) AS product_count,
           coalesce(max(reached), 0) AS covered_count, (SELECT count(*) FROM apprentices) AS apprentice_count
    FROM placed
    LEFT JOIN covered USING (week_start, bd_name)
    GROUP BY week_start, bd_name, anchor_name
)
