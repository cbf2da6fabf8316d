SELECT line_id, country, tag, cnt FROM count_entries
