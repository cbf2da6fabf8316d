SELECT a AS tag, row_number() OVER (PARTITION BY a ORDER BY together / either DESC, b) AS rnk, b AS related_tag,
       together, together / either AS jaccard
FROM tag_pairs WHERE together >= 2 QUALIFY rnk <= 10
