SELECT country, tag, cnt FROM merged_tallies
