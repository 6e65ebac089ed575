SELECT week_start, bd_name, count(DISTINCT product_id) AS submitted,
       count(DISTINCT product_id) FILTER (verdict IS NULL) AS before_quality,
       count(DISTINCT product_id) FILTER (verdict = 'in_quality') AS in_quality,
       count(DISTINCT product_id) FILTER (last_quality AND verdict IN ('fail', 'barred')) AS quality_rejected,
       count(DISTINCT product_id) FILTER (last_quality AND verdict = 'pass') AS quality_passed,
       count(DISTINCT product_id) FILTER (step = 'whitelist') AS whitelisted,
       count(*) FILTER (desc_num = 1 AND roles_count = 1 AND verdict = 'pass') AS in_cost,
       count(*) FILTER (desc_num = 1 AND (
           audit_role IN ('cost', 'admin') AND verdict = 'fail'
           OR (waived OR step = 'whitelist') AND last_role = 'cost' AND last_verdict = 'fail')) AS cost_rejected,
       count(*) FILTER (desc_num = 1 AND (
           audit_role = 'cost' AND verdict = 'pass'
           OR waived AND last_role = 'cost' AND last_verdict = 'pass')) AS cost_passed
FROM (
    SELECT *, audit_role = 'quality' AND role_desc_num = 1 AS last_quality,
           step IN ('return', 'quality_return') AND verdict = 'pass' AS waived
    FROM audit_journey
)
WHERE week_start IS NOT NULL AND bd_name IS NOT NULL
GROUP BY ALL
