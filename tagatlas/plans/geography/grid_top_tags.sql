SELECT cell_x, cell_y, row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY cnt DESC, tag) AS rnk, tag, cnt
FROM (
    SELECT floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y, tag, count(*) AS cnt
    FROM photo_tags WHERE is_valid GROUP BY ALL
)
QUALIFY rnk <= 10
