SELECT anchor_name, sum(current_income)::DECIMAL(18, 5) AS current_income, sum(predict_income) AS predict_income,
       sum(f.agency_income) AS agency_income,
       sum(f.agency_income) / nullif(sum(sum(f.agency_income)) OVER (), 0) AS agency_share,
       count(*) - count(profit_rate) AS unforecast_days
FROM ads_income_forecast f
GROUP BY anchor_name
