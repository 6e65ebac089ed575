SELECT row_id, e.account_id, serial_day AS live_date, caption AS event_name,
       sum(final_gmv)::DECIMAL(18, 2) AS final_gmv, sum(commission)::DECIMAL(18, 5) AS commission
FROM serial_dated_rows e
LEFT JOIN dws_sales_daily s ON s.account_id = e.account_id AND order_date = serial_day
WHERE sheet = 'event_session'
GROUP BY ALL
