-- `replayed_forecast` is the income forecast over the polls and the run day of a month ago.
SELECT order_date, anchor_name, age_days, current_income,
       coalesce(sum(commission), 0)::DECIMAL(18, 5) AS realized_income, predict_income,
       predict_income / nullif(realized_income, 0) AS predict_ratio
FROM replayed_forecast
LEFT JOIN dws_sales_daily USING (order_date, anchor_name)
GROUP BY order_date, anchor_name, age_days, current_income, predict_income
