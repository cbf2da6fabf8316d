WITH earlier AS (
    SELECT country, tag, row_number() OVER (PARTITION BY country ORDER BY sum(cnt) DESC, tag) AS old_rnk
    FROM count_entries WHERE tag <> '' GROUP BY country, tag
)
SELECT country, tag, old_rnk, rnk AS new_rnk,
       CASE WHEN (old_rnk <= 10) IS NOT TRUE THEN 'entered'
            WHEN (rnk <= 10) IS NOT TRUE THEN 'left'
            WHEN rnk < old_rnk THEN 'up'
            WHEN rnk > old_rnk THEN 'down'
            ELSE 'same' END AS movement
FROM earlier FULL JOIN dump_ranks USING (country, tag)
WHERE old_rnk <= 10 OR rnk <= 10
