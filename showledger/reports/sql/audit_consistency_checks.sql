WITH both_sheets AS (
    SELECT * FROM audit_quality_severity JOIN audit_funnel USING (week_start, bd_name)
), checks (week_start, bd_name, check_no, left_value, right_value) AS (
    SELECT week_start, bd_name, 1, submitted,
           before_quality + in_quality + quality_rejected + quality_passed + whitelisted FROM audit_funnel
    UNION ALL
    SELECT week_start, bd_name, 2, quality_passed + whitelisted, in_cost + cost_rejected + cost_passed FROM audit_funnel
    UNION ALL SELECT week_start, bd_name, 3, reviewed, first_rejected + first_passed FROM both_sheets
    UNION ALL SELECT week_start, bd_name, 4, reviewed, last_rejected + last_passed FROM both_sheets
    UNION ALL SELECT week_start, bd_name, 5, quality_rejected, last_rejected FROM both_sheets
    UNION ALL SELECT week_start, bd_name, 6, quality_passed, last_passed FROM both_sheets
    UNION ALL SELECT week_start, bd_name, 7, first_rejected, first_s + first_a + first_b + first_c FROM both_sheets
    UNION ALL SELECT week_start, bd_name, 8, last_rejected, last_s + last_a + last_b + last_c FROM both_sheets
)
SELECT *, left_value = right_value AS passed FROM checks
