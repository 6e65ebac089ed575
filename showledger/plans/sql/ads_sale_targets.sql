WITH live AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, anchor_name, sum(origin_gmv) AS paid, sum(final_gmv) AS kept
    FROM dws_sales_daily GROUP BY ALL
), clips AS (
    SELECT strftime(order_date, '%Y-%m') AS month_text, 'slices' AS anchor_name, sum(origin_gmv) AS paid,
           sum(final_gmv) AS kept
    FROM dws_slices GROUP BY ALL
)
SELECT month_text, anchor_name, month_text[1:4]::INT AS year_no, month_text[6:7]::INT AS month_no,
       (month_no + 2) // 3 AS quarter_no,
       CASE WHEN anchor_status = 'ended' THEN 'ended' ELSE coalesce(group_leader, 'ended') END AS group_leader,
       CASE WHEN anchor_status = 'ended' THEN '' ELSE coalesce(line, '') END AS line,
       origin_target, coalesce(live.paid, clips.paid, 0)::DECIMAL(18, 2) AS origin_finish,
       final_target, coalesce(live.kept, clips.kept, 0)::DECIMAL(18, 2) AS final_finish
FROM ods_targets
LEFT JOIN lowest_accounts USING (anchor_name)
LEFT JOIN live USING (month_text, anchor_name)
LEFT JOIN clips USING (month_text, anchor_name)
