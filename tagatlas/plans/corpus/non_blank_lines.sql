SELECT line_id, file_name, trim_padding(line) AS line FROM corpus_lines WHERE regexp_matches(line, '[^\x00-\x20]')
