SELECT oid, activity_id, promotion_id, promotion_type, cps_order_status, send_status, regimental_promotion_rate,
       regimental_promotion_amount, order_trade_amount, settlement_amount, expend_regimental_settle_amount,
       order_create_time, send_time, settlement_success_time, update_time,
       product_view[1].item_id AS item_id, product_view[1].item_title AS item_title
FROM leader_versions
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY update_time DESC NULLS LAST, arrival_no DESC) = 1
