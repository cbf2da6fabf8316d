SELECT country, tag, count(DISTINCT photo_id) AS distinct_photos FROM located_tags GROUP BY ALL
