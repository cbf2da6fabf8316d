SELECT photo_id, (row_number() OVER (PARTITION BY row_id ORDER BY piece_no))::INT AS pos, tag FROM photo_tags
