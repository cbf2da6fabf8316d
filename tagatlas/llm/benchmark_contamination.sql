WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
placed AS (
    SELECT side, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
),
hits AS (
    SELECT found.id AS doc_id, asked.id::VARCHAR AS item, unnest(range(found.place, found.place + len(asked.run))) AS hit
    FROM runs AS asked JOIN runs AS found ON asked.word = found.word AND found.run[1:len(asked.run)] = asked.run
    WHERE asked.side = 'item' AND found.side = 'document' AND (len(asked.run) = 10 OR asked.place = 1)
),
summary AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN summary ON id = doc_id
WHERE side = 'document'
