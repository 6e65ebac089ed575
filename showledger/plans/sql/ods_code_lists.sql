SELECT sheet, ref_id, caption,
       CASE WHEN amount1 IN (1, 2, 3, 4) THEN amount1::INT END AS severity,
       ['S', 'A', 'B', 'C'][severity] AS grade
FROM sheet_rows
WHERE ref_id IS NOT NULL AND sheet IN ('category', 'supplier_class', 'review_qc', 'review_cost', 'slice_activity')
QUALIFY row_id = min(row_id) OVER (PARTITION BY sheet, ref_id)
