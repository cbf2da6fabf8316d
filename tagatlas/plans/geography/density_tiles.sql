WITH tiled AS (
    SELECT row_id, user_nsid, zoom::INT AS zoom,
           floor(longitude * 2 ** zoom)::INT AS cell_x, floor(latitude * 2 ** zoom)::INT AS cell_y
    FROM (SELECT *, unnest(range(7)) AS zoom FROM photo_rows WHERE is_valid)
),
leaders AS (
    SELECT zoom, cell_x, cell_y, tag AS top_tag FROM tiled JOIN photo_tags USING (row_id)
    GROUP BY zoom, cell_x, cell_y, tag
    QUALIFY row_number() OVER (PARTITION BY zoom, cell_x, cell_y ORDER BY count(*) DESC, tag) = 1
)
SELECT zoom, cell_x, cell_y, count(*) AS records, count(DISTINCT user_nsid) AS owners, top_tag
FROM tiled LEFT JOIN leaders USING (zoom, cell_x, cell_y) GROUP BY ALL
