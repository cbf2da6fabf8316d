WITH RECURSIVE celled AS (
    SELECT row_id, user_nsid, floor(longitude * 16)::INT AS x, floor(latitude * 16)::INT AS y
    FROM photo_rows WHERE is_valid
),
busy AS (SELECT x, y FROM celled GROUP BY ALL HAVING count(DISTINCT user_nsid) >= 2),
reach(x, y, cell_x, cell_y) AS (
    SELECT x, y, x, y FROM busy
    UNION
    SELECT reach.x, reach.y, busy.x, busy.y
    FROM reach JOIN busy ON busy.x BETWEEN cell_x - 1 AND cell_x + 1 AND busy.y BETWEEN cell_y - 1 AND cell_y + 1
),
spots AS (
    SELECT * FROM celled
    JOIN (SELECT * FROM reach QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY cell_x, cell_y) = 1) USING (x, y)
),
leaders AS (
    SELECT cell_x, cell_y, tag AS top_tag FROM spots JOIN row_tags USING (row_id, user_nsid)
    GROUP BY cell_x, cell_y, tag
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(DISTINCT user_nsid) DESC, tag) = 1
)
SELECT cell_x, cell_y, count(DISTINCT (x, y)) AS cells, count(*) AS records, count(DISTINCT user_nsid) AS owners,
       top_tag
FROM spots LEFT JOIN leaders USING (cell_x, cell_y) GROUP BY ALL
