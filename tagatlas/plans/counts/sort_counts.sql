SELECT pos, country, pos - min(pos) OVER (PARTITION BY country) + 1 AS country_pos, tag, cnt
FROM (SELECT *, row_number() OVER (ORDER BY country, cnt DESC, tag NULLS LAST) AS pos FROM tag_tallies)
