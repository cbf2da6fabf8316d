SELECT tag, sum(uses)::BIGINT AS cnt, count(*) AS countries, first(country ORDER BY uses DESC, country) AS top_country,
       max(share) AS top_share, sum(share * log2(1 / share)) AS entropy
FROM (SELECT tag, country, cnt AS uses, cnt / sum(cnt) OVER (PARTITION BY tag) AS share FROM located_counts)
GROUP BY tag
