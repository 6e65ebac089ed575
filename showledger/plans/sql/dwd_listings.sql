WITH ends AS (
    SELECT body ->> 'activityId' AS activity_id, body ->> 'itemId' AS item_id,
           arg_min(body, arrival_no) AS oldest, arg_max(body, arrival_no) AS newest
    FROM readable_payloads
    WHERE feed = 'listing' AND json_type(body, '$.itemId') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
), timed AS (
    SELECT *, TRY_CAST(trim(regexp_extract(newest -> 'itemApplyTime', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS applied
    FROM ends
)
SELECT activity_id, item_id,
       oldest ->> 'itemTitle' AS item_title,
       TRY_CAST(oldest ->> 'sellerId' AS BIGINT)::VARCHAR AS seller_id,
       TRY_CAST(oldest ->> 'preActivityId' AS BIGINT)::VARCHAR AS pre_activity_id,
       (TRY_CAST(newest ->> 'itemPrice' AS BIGINT) * 0.01)::DECIMAL(18, 2) AS item_price,
       (TRY_CAST(newest ->> 'itemCommissionRate' AS BIGINT) * 0.001)::DECIMAL(10, 4) AS commission_rate,
       (TRY_CAST(newest ->> 'investmentPromotionRate' AS BIGINT) * 0.001)::DECIMAL(10, 4) AS service_rate,
       TRY_CAST(newest ->> 'itemStock' AS BIGINT) AS item_stock,
       CASE newest ->> 'itemAuditStatus' WHEN '1' THEN 'waiting' WHEN '2' THEN 'passed' WHEN '3' THEN 'refused'
            WHEN '5' THEN 'expired' END AS audit_status,
       newest ->> 'itemCategoryName' AS item_category,
       string_split(item_category, '>')[1] AS category_first,
       string_split(item_category, '>')[-1] AS category_last,
       CASE WHEN applied <> 0 AND applied BETWEEN -62135625600000 AND 253402271999999
            THEN epoch_ms(applied + 28800000) END AS apply_time,
       coalesce(array_to_string(newest ->> '$.contact[*]', ','), '') AS contact
FROM timed
