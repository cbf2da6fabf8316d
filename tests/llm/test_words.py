"""Tests for word splitting and hashing, compared with pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagatlas.llm.arrays import split_by_size
from tagatlas.llm.batches import rebatch_texts
from tagatlas.llm.words import ALPHANUMERIC, Words, rolling_hashes
from tests.llm.corpora import lower_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text("aaaaaB1é_\x00\x1c  \n\x0b", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    words = Words.of(pa.array(texts, pa.string()))
    assert [word.decode() for word in words.strings().to_pylist()] == [
        w for text in texts for w in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]

    terms = (
        Words.of(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        .strings()
        .to_pylist()
    )
    expected = [
        term
        for text in texts
        for term in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    ]
    assert [term.decode() for term in terms] == expected


@settings(deadline=None, database=None)
@given(TEXTS)
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = Words.of(pa.array(texts * 2, pa.string()))
    text_indices, positions = words.windows(2)
    strings = words.strings().to_pylist()
    starts = words.first[text_indices] + positions
    ngrams = [tuple(strings[start : start + 2]) for start in starts]
    hashes = rolling_hashes(words.hashes(), starts, 2).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * 50] + ["a" * pos + "b" + "a" * (49 - pos) for pos in range(50)]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == 51


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=30))
def test_split_by_size_covers_all_rows_within_size_limit(sizes):
    row_ranges = list(split_by_size(np.array(sizes, np.int64), 20))
    assert [row for start, stop in row_ranges for row in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : stop - 1]) <= 20 for start, stop in row_ranges)


def test_rebatch_preserves_rows_and_order_for_any_input_batch_size():
    texts = [f"{n:0{100 + n}}" for n in range(300)] + ["long" * 5000, ""]
    for batch_size in (1, 7, 1000):
        input_batches = pa.table({"text": texts}).to_batches(max_chunksize=batch_size)
        output_batches = [
            batch["text"].to_pylist()
            for batch in rebatch_texts(iter(input_batches), 10_000)
        ]
        assert [text for batch in output_batches for text in batch] == texts
        assert 15 < len(output_batches) < 30
        assert all(sum(map(len, batch[:-1])) <= 10_000 for batch in output_batches)
