SELECT country, row_number() OVER (PARTITION BY country ORDER BY owners DESC, tag) AS rnk, tag, owners, cnt
FROM (SELECT country, tag, count(DISTINCT user_nsid) AS owners, count(*) AS cnt FROM located_tags GROUP BY ALL)
QUALIFY rnk <= 10
