SELECT word, cnt FROM packed_counts
