WITH yearly AS (
    SELECT country, year(date_uploaded)::INT AS upload_year, tag, count(*) AS cnt
    FROM located_tags WHERE date_uploaded IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT now.*, coalesce(earlier.cnt, 0) AS prev_cnt, now.cnt - prev_cnt AS gain
    FROM yearly now LEFT JOIN yearly earlier
        ON earlier.country = now.country AND earlier.tag = now.tag AND earlier.upload_year = now.upload_year - 1
)
SELECT country, upload_year, row_number() OVER (PARTITION BY country, upload_year ORDER BY gain DESC, tag) AS rnk,
       tag, cnt, prev_cnt, gain
FROM gains WHERE gain > 0 QUALIFY rnk <= 10
