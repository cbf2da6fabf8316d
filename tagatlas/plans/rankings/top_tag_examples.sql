WITH leaders AS (
    SELECT country, tag, row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS rnk
    FROM located_counts QUALIFY rnk <= 10
),
candidates AS (
    SELECT country, rnk, tag, photo_id, max(date_uploaded) AS date_uploaded
    FROM located_tags JOIN leaders USING (country, tag) GROUP BY ALL
)
SELECT country, rnk, tag,
       (row_number() OVER (PARTITION BY country, rnk ORDER BY date_uploaded DESC NULLS LAST, photo_id DESC))::INT
           AS example_no,
       photo_id, date_uploaded
FROM candidates QUALIFY example_no <= 3
