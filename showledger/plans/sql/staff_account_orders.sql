-- Orders made while their account counted as the agency's own.
SELECT *
FROM dwd_orders o
WHERE EXISTS (SELECT 1 FROM ods_slice_periods p
              WHERE p.account_id = o.account_id AND order_create_time BETWEEN start_time AND end_time)
