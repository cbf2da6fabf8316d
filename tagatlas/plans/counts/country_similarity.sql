WITH profiles AS (
    SELECT country, tag, cnt / sqrt(sum(cnt::DOUBLE * cnt) OVER (PARTITION BY country)) AS weight
    FROM merged_tallies WHERE cnt > 0
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_tags, sum(a.weight * b.weight) AS cosine
FROM profiles a JOIN profiles b ON a.tag = b.tag AND a.country < b.country GROUP BY ALL
