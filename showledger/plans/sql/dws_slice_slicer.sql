SELECT * EXCLUDE (channel, partner_id) FROM dws_slices WHERE channel = 'slicer'
