WITH recounted AS (
    SELECT country, tag, count(*) AS cnt
    FROM (
        SELECT country, tag FROM located_tags ANTI JOIN dump_winners USING (photo_id)
        UNION ALL
        SELECT country, tag FROM dump_tags SEMI JOIN dump_winners USING (line_id)
    )
    GROUP BY ALL
)
SELECT country, tag, coalesce(located_counts.cnt, 0) AS old_cnt, coalesce(recounted.cnt, 0) AS new_cnt
FROM located_counts FULL JOIN recounted USING (country, tag)
WHERE old_cnt <> new_cnt
