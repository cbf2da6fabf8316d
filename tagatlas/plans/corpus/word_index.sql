SELECT word, file_name, count(*) AS cnt, count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line,
       max(line_no) AS last_line, count(*) OVER (PARTITION BY word) AS n_files
FROM corpus_words
JOIN (SELECT line_id, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM corpus_lines)
    USING (line_id)
GROUP BY word, file_name
