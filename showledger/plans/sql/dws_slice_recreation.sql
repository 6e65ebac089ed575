SELECT * EXCLUDE (channel) RENAME (partner_id AS author_id) FROM dws_slices WHERE channel = 'recreation'
