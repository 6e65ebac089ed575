-- The payloads that are a JSON object with an integer campaign id.
SELECT *
FROM (SELECT feed, arrival_no, CASE WHEN json_valid(payload) THEN payload END AS body FROM activity_payloads)
WHERE json_type(body, '$.activityId') IN ('BIGINT', 'UBIGINT')
