WITH gaps AS (
    SELECT row_id, photo_id, longitude, latitude, box.ordinal, box.country,
           abs(longitude - min_lon) % 360 AS to_west, abs(longitude - max_lon) % 360 AS to_east,
           CASE WHEN longitude BETWEEN min_lon AND max_lon THEN 0
                WHEN min_lon > max_lon AND (longitude >= min_lon OR longitude <= max_lon) THEN 0
                ELSE least(to_west, 360 - to_west, to_east, 360 - to_east) END AS dx,
           greatest(0, min_lat - latitude, latitude - max_lat) AS dy,
           sqrt(dx * dx + dy * dy) AS gap
    FROM placed, country_boxes box
    WHERE is_valid AND placed.country IS NULL
)
SELECT photo_id, longitude, latitude, country, gap FROM gaps
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(gap, 9), ordinal) = 1
