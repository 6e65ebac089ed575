WITH RECURSIVE declared AS (
    SELECT feed, expected, unnest(paths) AS field_path
    FROM (VALUES
        ('activity', 'number', ['activityId', 'activityType', 'activityStatus', 'activityBeginTime', 'activityEndTime',
                                'minItemCommissionRate', 'activityItemDataView.applyItemCount',
                                'activityItemDataView.waitAuditItemCount', 'activityItemDataView.auditPassItemCount']),
        ('activity', 'string', ['activityTitle', 'tips']),
        ('activity', 'array', ['promoterId']),
        ('activity', 'object', ['activityItemDataView']),
        ('listing', 'number', ['activityId', 'itemId', 'sellerId', 'preActivityId', 'itemPrice', 'itemCommissionRate',
                               'investmentPromotionRate', 'itemAuditStatus', 'itemStock', 'itemApplyTime']),
        ('listing', 'string', ['itemTitle', 'itemCategoryName']),
        ('listing', 'array', ['contact'])
    ) AS types(feed, expected, paths)
), fetched AS (
    SELECT DISTINCT arrival_no, feed, fetched_at::DATE AS fetch_day,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body
    FROM activity_payloads
    WHERE feed IN ('activity', 'listing')
), members AS (
    SELECT arrival_no, []::VARCHAR[] AS names, body AS content, 'OBJECT' AS kind FROM fetched WHERE body IS NOT NULL
    UNION ALL
    SELECT arrival_no, list_append(names, member.key), member.value, member.type
    FROM (SELECT * FROM members WHERE kind = 'OBJECT'), json_each(content) AS member
    QUALIFY row_number() OVER (PARTITION BY arrival_no, names, member.key ORDER BY member.id DESC) = 1
), present AS (
    SELECT DISTINCT arrival_no, array_to_string(names, '.') AS field_path,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type
    FROM members
    WHERE len(names) > 0
), noted AS (
    SELECT * FROM present
    UNION ALL
    SELECT arrival_no, '', 'unreadable' FROM fetched WHERE body IS NULL
    UNION ALL
    SELECT arrival_no, field_path, 'absent'
    FROM fetched JOIN declared USING (feed) ANTI JOIN present USING (arrival_no, field_path)
    WHERE body IS NOT NULL AND NOT contains(field_path, '.')
)
SELECT feed, fetch_day, field_path, json_type,
       CASE WHEN json_type IN ('unreadable', 'absent') THEN json_type WHEN expected IS NULL THEN 'undeclared'
            WHEN json_type IN (expected, 'null') THEN 'ok' ELSE 'type_changed' END AS verdict,
       count(*) AS payload_count,
       min(fetch_day) OVER (PARTITION BY feed, field_path, json_type) AS first_seen
FROM noted JOIN fetched USING (arrival_no) LEFT JOIN declared USING (feed, field_path)
GROUP BY feed, fetch_day, field_path, json_type, expected
