SELECT count(*) AS empty_lines FROM corpus_lines WHERE trim_padding(line) = ''
