WITH fixes AS (
    SELECT * FROM sheet_rows
    WHERE sheet = 'owner_fix' AND month_text IS NOT NULL AND person IS NOT NULL AND ref_id IS NOT NULL
), entries AS (
    SELECT *, strftime(sheet_date, '%Y-%m') AS entry_month
    FROM sheet_rows
    WHERE sheet = 'item_owner' AND sheet_date IS NOT NULL AND ref_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY sheet_date, ref_id)
)
SELECT sheet_date AS order_date, ref_id AS item_id, caption AS item_title,
       coalesce(
           (SELECT arg_min(f.person, f.row_id) FROM fixes f
            WHERE f.month_text = e.entry_month AND substr(f.ref_id, 2) = e.ref_id),
           CASE WHEN NOT EXISTS (SELECT 1 FROM fixes f WHERE f.month_text = e.entry_month AND f.person = e.person)
                THEN e.person END
       ) AS bd_name
FROM entries e
