WITH needed AS (SELECT greatest(5, count(DISTINCT row_id) / 1000) AS n FROM row_tags),
items AS (SELECT row_id, tag FROM row_tags JOIN tag_rows USING (tag) WHERE support >= (SELECT n FROM needed)),
twos AS (SELECT row_id, [a.tag, b.tag] AS tags FROM items a JOIN items b USING (row_id) WHERE a.tag < b.tag),
threes AS (SELECT row_id, list_append(tags, tag) AS tags FROM twos JOIN items USING (row_id) WHERE twos.tags[2] < tag),
fours AS (SELECT row_id, list_append(tags, tag) FROM threes JOIN items USING (row_id) WHERE tags[3] < tag)
SELECT tags[1] AS tag_1, tags[2] AS tag_2, tags[3] AS tag_3, tags[4] AS tag_4, len(tags)::INT AS set_size,
       count(*) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY tags HAVING count(*) >= (SELECT n FROM needed)
