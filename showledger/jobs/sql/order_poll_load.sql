-- A first run, which finds all files.
WITH judged AS (
    SELECT *, count(DISTINCT feed) OVER (PARTITION BY oid) = 2 AS is_paired,
           oid IS NOT NULL AND row_number() OVER (
               PARTITION BY feed, oid ORDER BY update_time DESC NULLS LAST, arrival_no DESC) = 1 AS wins
    FROM polled_lines
)
SELECT feed, fetch_day, 1 AS run_no, count(*) AS line_count, count(*) FILTER (oid IS NULL) AS keyless_count,
       count(*) FILTER (wins) AS inserted_count, 0::BIGINT AS updated_count,
       count(*) FILTER (wins AND is_paired) AS paired_count
FROM judged
GROUP BY feed, fetch_day
