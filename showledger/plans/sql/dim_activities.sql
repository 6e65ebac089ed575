WITH fields AS (
    SELECT body, TRY_CAST(body ->> 'activityStatus' AS BIGINT) AS status_code,
           TRY_CAST(trim(regexp_extract(body -> 'activityBeginTime', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS begin_time,
           TRY_CAST(trim(regexp_extract(body -> 'activityEndTime', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS end_time
    FROM readable_payloads
    WHERE feed = 'activity'
    QUALIFY row_number() OVER (PARTITION BY body ->> 'activityId' ORDER BY arrival_no DESC) = 1
), timed AS (
    SELECT body, status_code,
           CASE WHEN COLUMNS('_time$') <> 0 AND COLUMNS('_time$') BETWEEN -62135625600000 AND 253402271999999
                THEN epoch_ms(COLUMNS('_time$') + 28800000) END
    FROM fields
)
SELECT body ->> 'activityId' AS activity_id,
       body ->> 'activityTitle' AS activity_title,
       CASE body ->> 'activityType' WHEN '1' THEN 'ordinary' WHEN '2' THEN 'exclusive' WHEN '3' THEN 'joint'
            ELSE 'other' END AS activity_type,
       CASE status_code WHEN 1 THEN 'unpublished' WHEN 2 THEN 'published' WHEN 3 THEN 'promoting'
            WHEN 4 THEN 'expired' ELSE 'other' END AS activity_status,
       begin_time AS activity_begin_time,
       end_time AS activity_end_time,
       TRY_CAST(body ->> '$.activityItemDataView.applyItemCount' AS BIGINT) AS apply_item_count,
       TRY_CAST(body ->> '$.activityItemDataView.waitAuditItemCount' AS BIGINT) AS wait_audit_item_count,
       TRY_CAST(body ->> '$.activityItemDataView.auditPassItemCount' AS BIGINT) AS audit_pass_item_count,
       TRY_CAST(body ->> 'minItemCommissionRate' AS BIGINT) AS min_item_commission_rate,
       coalesce(array_to_string(body ->> '$.promoterId[*]', ','), '') AS promoter_ids,
       body ->> 'tips' AS tips,
       coalesce(status_code <> 4 OR end_time::DATE > DATE '2025-04-21', false) AS needs_refresh
FROM timed
