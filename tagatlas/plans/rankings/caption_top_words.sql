WITH captions AS (
    SELECT country, true AS in_title, form_decode(title) AS text FROM located
    UNION ALL
    SELECT country, false, form_decode(description) FROM located
),
counts AS (
    SELECT country, word, count(*) AS cnt, count(*) FILTER (in_title) AS title_cnt
    FROM (SELECT *, unnest(regexp_extract_all(trim_padding(text), '[^ \t\n\r\f]+')) AS word FROM captions)
    GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY cnt DESC, word) AS rnk, word, cnt, title_cnt
FROM counts QUALIFY rnk <= 10
