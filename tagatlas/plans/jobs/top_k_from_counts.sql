SELECT country, row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS rnk, tag, cnt,
       country || chr(9) || replace(tag, chr(9), ':') || ':' || cnt AS out_line
FROM count_entries
QUALIFY rnk <= 10
