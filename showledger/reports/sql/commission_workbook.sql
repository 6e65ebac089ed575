SELECT 'live_session_gmv' AS sheet_name, count(*) AS row_count, 11 AS column_count FROM live_session_gmv
UNION ALL SELECT 'paid_traffic_kpi', count(*), 10 FROM paid_traffic_kpi
UNION ALL SELECT 'external_gmv_share', count(*), 5 FROM external_gmv_share
UNION ALL SELECT 'target_monitor', count(*), 7 FROM target_monitor
UNION ALL SELECT 'bd_commission_base', count(*), 6 FROM bd_commission_base
UNION ALL SELECT 'private_domain_sales', count(*), 8 FROM private_domain_sales
UNION ALL SELECT 'event_session_actuals', count(*), 6 FROM event_session_actuals
UNION ALL SELECT 'slice_settlement', count(*), 8 FROM slice_settlement
