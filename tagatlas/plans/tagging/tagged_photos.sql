SELECT photo_id, user_tags FROM photos WHERE user_tags <> ''
