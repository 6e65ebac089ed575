SELECT order_date, account_id, item_id, item_title, anchor_name, origin_gmv, final_gmv, commission,
       final_gmv / nullif(origin_gmv, 0) AS final_rate, commission / nullif(final_gmv, 0) AS commission_rate
FROM dws_sales_daily s
WHERE final_gmv > 10000 AND order_date <= '2025-04-20'
  AND order_date >= (SELECT min(sheet_date) FROM sheet_rows r
                     WHERE sheet = 'report_start' AND r.account_id = s.account_id)
