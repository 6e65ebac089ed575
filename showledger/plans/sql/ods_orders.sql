SELECT oid, account_id, buyer_open_id, cps_order_status, send_status, settlement_biz_type, order_trade_amount,
       settlement_amount, order_create_time, pay_time, send_time, recv_time, settlement_success_time, update_time,
       product.item_id, product.item_title, product.seller_id, product.num, product.commission_rate,
       product.estimated_income
FROM order_versions
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY update_time DESC NULLS LAST, arrival_no DESC) = 1
