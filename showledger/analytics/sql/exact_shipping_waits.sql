-- The sorted waits, in minutes, whose quantiles are estimated.
SELECT seller_id, list_sort(list((epoch_ms(send_time) - epoch_ms(order_create_time)) // 60000)) AS waits
FROM dwd_orders
WHERE order_status <> 'invalid' AND seller_id IS NOT NULL AND send_time >= order_create_time
GROUP BY ROLLUP (seller_id)
HAVING count(*) > 0
