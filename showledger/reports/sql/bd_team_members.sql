-- Each BD's team.
SELECT person AS bd_name, arg_min(caption, row_id) AS team
FROM sheet_rows
WHERE sheet = 'bd_team' AND person IS NOT NULL AND caption IS NOT NULL
GROUP BY ALL
