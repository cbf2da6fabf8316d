SELECT country, tag, cnt FROM dump_counts
