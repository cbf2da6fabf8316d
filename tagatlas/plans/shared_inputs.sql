-- The readings of the tables that the statements of single queries build on.
WITH
-- Corpus
corpus_words AS (
    SELECT line_id, file_name, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(trim_padding(line), '[^ \t\n\r\f]+') AS words FROM corpus_lines)
),
corpus_counts AS (SELECT word, count(*) AS cnt FROM corpus_words GROUP BY ALL),
packed_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT file_id,
               regexp_replace(regexp_replace(hex(content), '^EFBBBF', ''), '(..)', '%\1', 'g') AS escaped,
               regexp_split_to_array(form_decode(escaped), '\r\n|\n|\r') AS pieces,
               CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS lines
        FROM text_files
        WHERE string_split(file_name, '/')[-1][1] NOT IN ('_', '.')
    )
),
packed_counts AS (
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest(regexp_extract_all(trim_padding(line), '[^ \t\n\r\f]+')) AS word FROM packed_lines)
    GROUP BY ALL
),

-- Catalogue
photo_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *,
           isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90 AS is_valid
    FROM photos
),
photo_boxes AS (
    SELECT row_id, photo_id, ordinal, country,
           sqrt((centre_lat - latitude) * (centre_lat - latitude)
                + (centre_lon - longitude) * (centre_lon - longitude)) AS distance
    FROM photo_rows
    JOIN country_boxes ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
),
placed AS (
    SELECT photo_rows.*, ordinal, country, distance
    FROM photo_rows LEFT JOIN photo_boxes USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, ordinal) = 1
),
located AS (SELECT * FROM placed WHERE country IS NOT NULL),
photo_pieces AS (
    SELECT row_id, photo_id, unnest(pieces) AS spelling, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT row_id, photo_id, string_split(form_decode(user_tags), ',') AS pieces FROM photo_rows)
),
photo_tags AS (
    SELECT placed.*, piece_no, spelling, coalesce(form_decode(folded), folded) AS tag
    FROM (SELECT *, lower(trim_padding(spelling)) AS folded FROM photo_pieces) JOIN placed USING (row_id)
    WHERE folded <> ''
),
tags_per_row AS (SELECT row_id, count(*) AS n_tags FROM photo_tags GROUP BY ALL),
located_tags AS (SELECT * FROM photo_tags WHERE country IS NOT NULL),
located_counts AS (SELECT country, tag, count(*) AS cnt FROM located_tags GROUP BY ALL),
row_tags AS (SELECT DISTINCT row_id, user_nsid, tag FROM photo_tags),
tag_rows AS (SELECT tag, count(*) AS support FROM row_tags GROUP BY ALL),
tag_pairs AS (
    SELECT a.tag AS a, b.tag AS b, count(*) AS together, count(DISTINCT a.user_nsid) AS owners,
           any_value(of_a.support + of_b.support) - count(*) AS either
    FROM row_tags a JOIN row_tags b ON a.row_id = b.row_id AND a.tag <> b.tag
    JOIN tag_rows of_a ON of_a.tag = a.tag
    JOIN tag_rows of_b ON of_b.tag = b.tag
    GROUP BY a.tag, b.tag
),

-- Raw dump
dump_fields AS (SELECT *, string_split(line, chr(9)) AS f FROM photo_lines),
dump_numbers AS (
    SELECT field,
           CASE WHEN regexp_full_match(text, '[+-]?(NaN|Infinity)') THEN text::DOUBLE
                WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                    THEN rtrim(text, 'dDfF')::DOUBLE
                WHEN hex.whole || hex.fraction <> ''
                    THEN if(hex.sign = '-', -1, 1) * ('0x' || hex.whole || hex.fraction)::UBIGINT::DOUBLE
                         * 2 ** (hex.exponent::INT - 4 * length(hex.fraction))
           END AS number
    FROM (
        SELECT field, trim_padding(field) AS text,
               regexp_extract(text, '^([+-]?)0[xX]([[:xdigit:]]*)\.?([[:xdigit:]]*)[pP]([+-]?\d+)[dDfF]?$',
                              ['sign', 'whole', 'fraction', 'exponent']) AS hex
        FROM (SELECT DISTINCT unnest(f[11:12]) AS field FROM dump_fields)
    )
),
dump_records AS (
    SELECT line_id, file_name, f,
           [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS integers,
           integers[1] AS photo_id, nullif(f[2], '') AS user_nsid, nullif(f[9], '') AS user_tags,
           CASE WHEN regexp_full_match(f[5], '\d{1,10}') THEN make_timestamp(f[5]::BIGINT * 1000000) END
               AS date_uploaded,
           lon.number AS longitude, lat.number AS latitude
    FROM dump_fields
    JOIN dump_numbers lon ON lon.field = f[11]
    JOIN dump_numbers lat ON lat.field = f[12]
),
dump_located AS (
    SELECT dump_records.*, country
    FROM dump_records
    JOIN country_boxes ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
    QUALIFY row_number() OVER (
        PARTITION BY line_id
        ORDER BY sqrt((centre_lat - latitude) * (centre_lat - latitude)
                      + (centre_lon - longitude) * (centre_lon - longitude)), ordinal
    ) = 1
),
dump_tags AS (
    SELECT line_id, file_name, country, coalesce(form_decode(folded), folded) AS tag
    FROM (
        SELECT *, lower(trim_padding(piece)) AS folded
        FROM (SELECT *, unnest(string_split(form_decode(user_tags), ',')) AS piece FROM dump_located)
    )
    WHERE folded <> ''
),
dump_counts AS (SELECT country, tag, count(*) AS cnt FROM dump_tags GROUP BY ALL),
dump_ranks AS (
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS rnk, tag, cnt FROM dump_counts
),
dump_winners AS (
    SELECT * FROM dump_records WHERE photo_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY photo_id)
),

-- Stored counts
count_entries AS (
    SELECT line_id, part.country, part.tag, try_cast(part.cnt AS BIGINT) AS cnt
    FROM (
        SELECT line_id,
               regexp_extract(trim_padding(line), '(?s)^([^:]*):(.*)\t[\x00-\x08\x0a-\x20]*([+-]?\d+)$',
                              ['country', 'tag', 'cnt']) AS part
        FROM count_lines
    )
    WHERE try_cast(part.cnt AS BIGINT) IS NOT NULL
),
merged_tallies AS (SELECT country, tag, sum(cnt)::BIGINT AS cnt FROM tag_tallies WHERE tag <> '' GROUP BY ALL),
tally_leaders AS (
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS rnk, tag, cnt
    FROM merged_tallies QUALIFY rnk <= 10
)
