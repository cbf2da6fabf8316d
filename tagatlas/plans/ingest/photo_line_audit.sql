WITH lines AS (
    SELECT d.file_name, d.line, d.f, r.longitude, r.latitude, r.user_tags, l.country, coalesce(t.n_tags, 0) AS n_tags
    FROM dump_fields d
    LEFT JOIN dump_records r USING (line_id)
    LEFT JOIN dump_located l USING (line_id)
    LEFT JOIN (SELECT line_id, count(*) AS n_tags FROM dump_tags GROUP BY ALL) t USING (line_id)
)
SELECT file_name,
       CASE WHEN line = '' THEN 'empty_line'
            WHEN len(f) < 12 THEN 'short_row'
            WHEN f[11] = '' OR f[12] = '' THEN 'no_coordinates'
            WHEN longitude IS NULL OR latitude IS NULL THEN 'bad_coordinates'
            WHEN country IS NULL THEN 'no_country'
            WHEN f[9] = '' THEN 'no_tags'
            WHEN form_decode(user_tags) IS NULL THEN 'bad_escape'
            WHEN n_tags = 0 THEN 'no_usable_tag'
            ELSE 'counted' END AS outcome,
       count(*) AS n_lines, sum(n_tags)::BIGINT AS occurrences
FROM lines GROUP BY file_name, outcome
