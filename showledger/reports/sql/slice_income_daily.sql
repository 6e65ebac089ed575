SELECT order_date, sum(COLUMNS('_gmv$'))::DECIMAL(18, 2), sum(s.estimated_income)::DECIMAL(18, 2) AS estimated_income,
       sum(s.service_income)::DECIMAL(18, 5) AS service_income,
       sum(s.estimated_income + s.service_income)::DECIMAL(18, 5) AS total_income
FROM dws_slices s
WHERE order_date BETWEEN '2025-04-01' AND '2025-04-20'
GROUP BY order_date
