WITH homes AS (
    SELECT tag, country AS home_country, count(DISTINCT user_nsid) AS home_support,
           (sum(home_support) OVER (PARTITION BY tag))::BIGINT AS total_support
    FROM located_tags GROUP BY tag, country
    QUALIFY total_support >= 3 AND 3 * home_support >= 2 * total_support
)
SELECT DISTINCT photo_id, country, tag, home_country, home_support, total_support
FROM located_tags JOIN homes USING (tag) WHERE country <> home_country
