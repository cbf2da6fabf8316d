SELECT replace(replace(text, chr(10), '%0A'), chr(13), '%0D') AS line
FROM (
    SELECT country || chr(9) || string_agg(tag || ':' || cnt, ', ' ORDER BY rnk) AS text
    FROM tally_leaders GROUP BY country
)
