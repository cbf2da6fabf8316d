WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b, owners / sum(owners) OVER (PARTITION BY a) AS share FROM tag_pairs WHERE owners >= 2
),
steps(step, tag, links, score) AS (
    SELECT 0, a, count(*), 1::DOUBLE FROM links GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN links ON a = tag WHERE step < 200 GROUP BY step, b
)
SELECT tag, links, score / count(*) OVER () AS score FROM steps WHERE step = 200
