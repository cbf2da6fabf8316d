SELECT from_country, country AS to_country, count(*) AS moves, count(DISTINCT user_nsid) AS owners
FROM (
    SELECT *, lag(country) OVER (PARTITION BY user_nsid ORDER BY date_taken, photo_id, country) AS from_country
    FROM located WHERE date_taken IS NOT NULL
)
WHERE from_country <> country GROUP BY ALL
