WITH homes AS (
    SELECT user_nsid, country AS home FROM located GROUP BY user_nsid, country
    QUALIFY row_number() OVER (PARTITION BY user_nsid ORDER BY count(*) DESC, country) = 1
),
counts AS (
    SELECT country, if(country = home, 'local', 'visitor') AS audience, tag, count(*) AS cnt
    FROM located_tags JOIN homes USING (user_nsid) GROUP BY ALL
)
SELECT country, audience, row_number() OVER (PARTITION BY country, audience ORDER BY cnt DESC, tag) AS rnk, tag, cnt
FROM counts QUALIFY rnk <= 10
