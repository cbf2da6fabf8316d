SELECT country, month_start, row_number() OVER (PARTITION BY country, month_start ORDER BY cnt DESC, tag) AS rnk,
       tag, cnt
FROM (
    SELECT country, date_trunc('month', date_taken)::DATE AS month_start, tag, count(*) AS cnt
    FROM located_tags WHERE date_taken IS NOT NULL GROUP BY ALL
)
QUALIFY rnk <= 10
