SELECT country, count(*)::INT AS n_listed, string_agg(tag || ':' || cnt, ', ' ORDER BY cnt DESC, tag) AS top_tags
FROM (SELECT * FROM located_counts QUALIFY row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) <= 10)
GROUP BY country
