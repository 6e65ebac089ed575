WITH entries AS (
    SELECT order_date, anchor_name, origin_gmv, final_gmv FROM dws_sales_daily
    UNION ALL
    SELECT sheet_date, person, coalesce(round(amount1, 2), 0), coalesce(round(amount1, 2), 0)
    FROM sheet_rows WHERE sheet = 'contest_sales' AND sheet_date IS NOT NULL AND person IS NOT NULL
), lines AS (
    SELECT order_date, anchor_name, sum(origin_gmv) AS paid, sum(final_gmv) AS kept
    FROM entries GROUP BY order_date, ROLLUP (anchor_name)
)
SELECT order_date,
       row_number() OVER (PARTITION BY order_date ORDER BY anchor_name IS NULL, paid DESC, anchor_name)::INT AS line_no,
       anchor_name, paid::DECIMAL(18, 2) AS origin_gmv, kept::DECIMAL(18, 2) AS final_gmv,
       CASE WHEN paid >= 10000 THEN round(paid * 0.0001, 1) || '万' ELSE round(paid, 1) || '元' END AS origin_text,
       CASE WHEN kept >= 10000 THEN round(kept * 0.0001, 1) || '万' ELSE round(kept, 1) || '元' END AS final_text,
       -- The quotient is cut to three decimals in integers, so rounding it to two is exact.
       round(((kept * 10000000)::HUGEINT // nullif(paid * 100, 0)::HUGEINT)::BIGINT * 0.001, 2) || '%' AS rate_text
FROM lines
