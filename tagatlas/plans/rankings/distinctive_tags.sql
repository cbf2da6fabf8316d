WITH spread AS (SELECT *, count(*) OVER (PARTITION BY tag) AS countries FROM located_counts),
scored AS (SELECT *, cnt * ln((SELECT count(DISTINCT country) FROM spread) / countries) AS score FROM spread)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY round(score, 6) DESC, tag) AS rnk,
       tag, cnt, countries, score
FROM scored QUALIFY rnk <= 10
