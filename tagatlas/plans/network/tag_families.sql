WITH RECURSIVE links AS MATERIALIZED (SELECT a, b FROM tag_pairs WHERE owners >= 2 AND 10 * together >= either),
reach(tag, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = tag WHERE origin < b
)
SELECT tag, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size FROM reach GROUP BY tag
