SELECT table_name, row_count, gmv::DECIMAL(18, 2) AS gmv
FROM (
    SELECT 'dim_accounts' AS table_name, count(*) AS row_count, NULL AS gmv FROM dim_accounts
    UNION ALL SELECT 'dwd_orders', count(*), coalesce(sum(amount), 0) FROM dwd_orders
    UNION ALL SELECT 'dwd_leader_orders', count(*), coalesce(sum(amount), 0) FROM dwd_leader_orders
    UNION ALL SELECT 'dwd_item_periods', count(*), NULL FROM dwd_item_periods
    UNION ALL SELECT 'dws_sales_daily', count(*), coalesce(sum(origin_gmv), 0) FROM dws_sales_daily
    UNION ALL SELECT 'dws_sales_owned', count(*), coalesce(sum(origin_gmv), 0) FROM dws_sales_owned
    UNION ALL SELECT 'dws_slice_mcn', count(*), coalesce(sum(origin_gmv), 0) FROM dws_slice_mcn
    UNION ALL SELECT 'dws_slice_recreation', count(*), coalesce(sum(origin_gmv), 0) FROM dws_slice_recreation
    UNION ALL SELECT 'dws_slice_slicer', count(*), coalesce(sum(origin_gmv), 0) FROM dws_slice_slicer
    UNION ALL SELECT 'ads_income_forecast', count(*), NULL FROM ads_income_forecast
    UNION ALL SELECT 'ads_sale_targets', count(*), NULL FROM ads_sale_targets
    UNION ALL SELECT 'ads_bd_product_reviews', count(*), NULL FROM ads_bd_product_reviews
)
