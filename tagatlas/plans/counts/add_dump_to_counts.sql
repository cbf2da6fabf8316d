SELECT country, tag, coalesce(merged_tallies.cnt, 0) AS stored_cnt, coalesce(dump_counts.cnt, 0) AS added_cnt,
       stored_cnt + added_cnt AS cnt
FROM merged_tallies FULL JOIN dump_counts USING (country, tag)
