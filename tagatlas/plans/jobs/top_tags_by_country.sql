WITH shard_counts AS (
    -- In UTF-16, U+E000 to U+FFFF come after all characters beyond U+FFFF.
    SELECT file_name, country, tag, count(*) AS cnt,
           [unicode(c) + if(unicode(c) BETWEEN 57344 AND 65535, 1114112, 0) FOR c IN string_split(tag, '')] AS utf16
    FROM dump_tags GROUP BY file_name, country, tag
),
kept AS (
    SELECT * FROM shard_counts
    QUALIFY row_number() OVER (PARTITION BY file_name, country ORDER BY cnt DESC, utf16) <= 30
),
ranked AS (
    SELECT country, tag, sum(cnt) AS total, row_number() OVER (PARTITION BY country ORDER BY total DESC, utf16) AS rnk
    FROM kept GROUP BY country, tag, utf16
)
SELECT country, string_agg(tag || ':' || total, ', ' ORDER BY rnk) AS top_tags
FROM ranked WHERE rnk <= 10 GROUP BY country
