SELECT * FROM (SELECT photo_id, form_decode(user_tags) AS user_tags FROM photos) WHERE user_tags <> ''
