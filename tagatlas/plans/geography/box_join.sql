SELECT photo_id, ordinal, country, distance FROM photo_boxes
