"""Reports on a text corpus."""

from tagatlas.plans.corpus.lines import (
    count_empty_lines,
    count_words,
    line_counters,
    non_blank_lines,
    tokenize,
)
from tagatlas.plans.corpus.vocabulary import (
    bigram_counts,
    file_keywords,
    word_index,
    word_ranks,
)

__all__ = [
    "bigram_counts",
    "count_empty_lines",
    "count_words",
    "file_keywords",
    "line_counters",
    "non_blank_lines",
    "tokenize",
    "word_index",
    "word_ranks",
]
