WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n_words
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY a, b
),
links AS (
    SELECT a, b
    FROM common JOIN sizes AS one ON a = one.doc_id JOIN sizes AS other ON b = other.doc_id
    WHERE 100 * n_common >= 85 * (one.n_shingles + other.n_shingles - n_common)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON reached = a
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
