-- Every polled version of a service-fee order, with its times as local timestamps.
SELECT * EXCLUDE (order_create_time, send_time, settlement_success_time, update_time),
       CASE WHEN COLUMNS('_time$') <> 0 AND COLUMNS('_time$') BETWEEN -62135625600000 AND 253402271999999
            THEN epoch_ms(COLUMNS('_time$') + 28800000) END
FROM leader_orders
WHERE oid IS NOT NULL
