SELECT * EXCLUDE (channel) RENAME (partner_id AS mcn_id) FROM dws_slices WHERE channel = 'mcn'
