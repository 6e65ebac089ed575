-- Every polled version of an affiliate order, with its times as local timestamps.
SELECT oid, arrival_no, fetched_at, distributor_id AS account_id, buyer_open_id, cps_order_status, send_status,
       settlement_biz_type, order_trade_amount, settlement_amount, product_view[1] AS product,
       CASE WHEN COLUMNS('_time$') <> 0 AND COLUMNS('_time$') BETWEEN -62135625600000 AND 253402271999999
            THEN epoch_ms(COLUMNS('_time$') + 28800000) END
FROM cps_orders
WHERE oid IS NOT NULL
