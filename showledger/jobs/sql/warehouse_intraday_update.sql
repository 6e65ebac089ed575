SELECT 0 AS stage_no, * FROM totals_at_0
UNION ALL
SELECT 1, * FROM totals_at_1
UNION ALL
SELECT 2, * FROM totals_at_2
UNION ALL
SELECT 3, * FROM stored_day_totals
