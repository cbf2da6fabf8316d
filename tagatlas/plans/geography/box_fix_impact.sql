WITH revised AS (
    SELECT * FROM country_boxes ANTI JOIN box_fixes USING (ordinal) UNION ALL BY NAME SELECT * FROM box_fixes
),
moved AS (
    SELECT row_id, placed.country AS old_country, revised.country AS new_country
    FROM placed LEFT JOIN revised ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY sqrt((centre_lat - latitude) * (centre_lat - latitude)
                      + (centre_lon - longitude) * (centre_lon - longitude)), revised.ordinal
    ) = 1
)
SELECT old_country, new_country, count(*) AS records, coalesce(sum(n_tags), 0)::BIGINT AS occurrences
FROM moved LEFT JOIN tags_per_row USING (row_id) GROUP BY ALL
