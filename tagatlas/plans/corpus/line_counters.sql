SELECT l.file_name, count(DISTINCT line_id) AS n_lines, count(*) FILTER (trim_padding(line) = '') AS empty_lines,
       count(word) AS n_words, count(DISTINCT word) AS distinct_words
FROM corpus_lines l LEFT JOIN corpus_words USING (line_id)
GROUP BY l.file_name
