SELECT word, cnt FROM corpus_counts
