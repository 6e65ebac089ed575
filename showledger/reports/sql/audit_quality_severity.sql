WITH graded AS (
    SELECT *, role_num = 1 AS is_first, role_desc_num = 1 AS is_last,
           (SELECT arg_min(grade, severity) FROM ods_code_lists
            WHERE sheet = 'review_qc' AND list_contains(string_split(deny_list, ','), ref_id)) AS worst
    FROM audit_journey
    WHERE audit_role = 'quality' AND week_start IS NOT NULL AND bd_name IS NOT NULL
)
SELECT week_start, bd_name, count(DISTINCT product_id) AS reviewed,
       count(*) FILTER (is_first AND verdict IN ('fail', 'barred')) AS first_rejected,
       count(*) FILTER (is_first AND verdict = 'pass') AS first_passed,
       count(*) FILTER (is_first AND worst = 'S') AS first_s, count(*) FILTER (is_first AND worst = 'A') AS first_a,
       count(*) FILTER (is_first AND worst = 'B') AS first_b, count(*) FILTER (is_first AND worst = 'C') AS first_c,
       count(*) FILTER (is_last AND verdict IN ('fail', 'barred')) AS last_rejected,
       count(*) FILTER (is_last AND verdict = 'pass') AS last_passed,
       count(*) FILTER (is_last AND worst = 'S') AS last_s, count(*) FILTER (is_last AND worst = 'A') AS last_a,
       count(*) FILTER (is_last AND worst = 'B') AS last_b, count(*) FILTER (is_last AND worst = 'C') AS last_c
FROM graded
GROUP BY ALL
