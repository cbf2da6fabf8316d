SELECT country, tag, cnt FROM located_counts
