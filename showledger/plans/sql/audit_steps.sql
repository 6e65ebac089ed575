WITH decisions AS (
    SELECT log_id, target_id AS product_id, created_at,
           CASE WHEN act_code = 1 AND result_code IN (3, 4, 5, 13) THEN ['quality', 'review']
                WHEN act_code IN (0, 1, 13) AND result_code = 14 AND user_id <> 'admin'
                     OR act_code IN (0, 13) AND result_code = 4 THEN ['quality', 'return']
                WHEN act_code IN (3, 12, 15) AND result_code IN (9, 10, 22, 25) THEN ['cost', 'review']
                WHEN act_code IN (1, 12, 14) AND result_code = 20 THEN ['cost', 'return']
                WHEN user_id = 'admin' AND act_code = 1 AND result_code = 14 THEN ['admin', 'quality_return']
                WHEN user_id = 'admin' AND act_code = 3 AND result_code = 20 THEN ['admin', 'cost_return']
                WHEN act_code = 12 AND result_code = 23 THEN ['admin', 'whitelist']
                ELSE ['unknown', 'unknown'] END AS class,
           CASE WHEN result_code IN (3, 9, 13, 14, 20, 25) THEN 'fail' WHEN result_code = 4 THEN 'barred'
                WHEN result_code IN (5, 10, 18, 22, 23) THEN 'pass' END AS raw_verdict,
           CASE WHEN deny_type_1 = '' OR deny_type_2 = '' THEN deny_type_1
                ELSE deny_type_1 || ',' || deny_type_2 END AS deny_list
    FROM action_log
    WHERE target_kind = 'product' AND status_code = 1 AND target_id IS NOT NULL AND act_code NOT IN (4, 8)
      AND raw_verdict IS NOT NULL
)
SELECT log_id, product_id, class[1] AS audit_role, class[2] AS step, raw_verdict, deny_list,
       row_number() OVER history::INT AS audit_num,
       row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, log_id DESC)::INT AS desc_num,
       row_number() OVER (PARTITION BY product_id, class[1] ORDER BY created_at NULLS FIRST, log_id)::INT AS role_num,
       row_number() OVER (
           PARTITION BY product_id, class[1] ORDER BY created_at DESC NULLS LAST, log_id DESC)::INT AS role_desc_num,
       count(DISTINCT class[1]) OVER (PARTITION BY product_id)::INT AS roles_count,
       lag(class[1]) OVER history AS last_role,
       lag(raw_verdict) OVER history AS last_verdict,
       created_at
FROM decisions
WINDOW history AS (PARTITION BY product_id ORDER BY created_at NULLS FIRST, log_id)
