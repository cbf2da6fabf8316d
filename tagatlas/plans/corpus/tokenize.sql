SELECT line_id, word FROM corpus_words
