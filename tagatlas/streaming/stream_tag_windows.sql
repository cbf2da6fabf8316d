SELECT window_start, country, row_number() OVER (PARTITION BY window_start, country ORDER BY cnt DESC, tag) AS rnk,
       tag, cnt
FROM (
    SELECT date_trunc('week', date_uploaded)::DATE - days_back AS window_start, country, tag, count(*) AS cnt
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM located_tags WHERE date_uploaded IS NOT NULL)
    GROUP BY ALL
)
QUALIFY rnk <= 10
