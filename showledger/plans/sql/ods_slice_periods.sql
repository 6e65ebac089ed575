SELECT row_id, account_id,
       CASE WHEN COLUMNS('_time$') BETWEEN -59926435200 AND 255611462399
            THEN TIMESTAMP '1899-12-30' + to_microseconds(COLUMNS('_time$')::BIGINT * 1000000) END
FROM (
    SELECT row_id, account_id, round(start_serial * 86400) AS start_time, round(end_serial * 86400) AS end_time
    FROM sheet_rows
    WHERE sheet = 'slice_account' AND account_id IS NOT NULL
)
