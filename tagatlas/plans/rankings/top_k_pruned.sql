WITH kept AS (
    SELECT country, tag, count(*) AS cnt FROM located_tags GROUP BY farm_id, country, tag
    QUALIFY row_number() OVER (PARTITION BY farm_id, country ORDER BY count(*) DESC, tag) <= 30
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(cnt) DESC, tag) AS rnk, tag,
       sum(cnt)::BIGINT AS cnt
FROM kept GROUP BY country, tag QUALIFY rnk <= 10
