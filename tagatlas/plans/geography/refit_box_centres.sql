WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT row_id, ordinal, longitude, latitude FROM photo_boxes JOIN photo_rows USING (row_id)
),
passes(pass, ordinal, country, centre_lon, centre_lat, records) AS (
    SELECT 0, ordinal, country, centre_lon, centre_lat, 0::BIGINT FROM country_boxes
    UNION ALL
    SELECT pass + 1, ordinal, country, coalesce(avg(longitude) FILTER (won), centre_lon),
           coalesce(avg(latitude) FILTER (won), centre_lat), count(row_id) FILTER (won)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_id
            ORDER BY sqrt((centre_lat - latitude) * (centre_lat - latitude)
                          + (centre_lon - longitude) * (centre_lon - longitude)), ordinal
        ) = 1 AS won
        FROM passes LEFT JOIN candidates USING (ordinal) WHERE pass < 5
    )
    GROUP BY pass, ordinal, country, centre_lon, centre_lat
)
SELECT ordinal, fifth.country, fifth.centre_lon, fifth.centre_lat,
       opening.records AS first_records, fifth.records AS last_records
FROM passes fifth JOIN passes opening USING (ordinal) WHERE fifth.pass = 5 AND opening.pass = 1
