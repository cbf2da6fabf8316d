SELECT photo_id, spelling AS tag FROM photo_pieces WHERE spelling <> ''
