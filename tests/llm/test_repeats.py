"""Tests for both repeated-passage removers, compared with a brute-force index of all word windows."""

import hashlib
import random
from collections import defaultdict
from functools import partial
from itertools import groupby

import pyarrow as pa
import pytest

from tagatlas.llm import block_anchors, sparse_suffixes
from tagatlas.llm.batches import select_keyed_texts
from tagatlas.llm.queries import suffix_array_repeats
from tagatlas.llm.repeats import sort_for_shuffle
from tagatlas.llm.words import Words
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    sort_records,
    random_text,
    split_words,
    read_stored_rows,
)

REPEAT_REMOVERS = {
    "anchors": block_anchors.remove_repeats,
    "suffixes": partial(sparse_suffixes.remove_repeats, seed_words=3),
}


def brute_force_repeats(docs, min_words, keep_first):
    occurrences_by_hash = defaultdict(list)
    for doc_id, text in docs:
        words = split_words(text)
        for start in range(len(words) - min_words + 1):
            occurrences_by_hash[hash(tuple(words[start : start + min_words]))].append(
                (doc_id is None, doc_id or 0, start)
            )
    first_occurrences = {
        window_hash: min(occurrences)
        for window_hash, occurrences in occurrences_by_hash.items()
        if len(occurrences) > 1
    }
    for doc_id, text in docs:
        words, repeated, removed = split_words(text), set(), set()
        for start in range(len(words) - min_words + 1):
            if earliest := first_occurrences.get(
                hash(tuple(words[start : start + min_words]))
            ):
                repeated.update(range(start, start + min_words))
                if not keep_first or earliest != (doc_id is None, doc_id or 0, start):
                    removed.update(range(start, start + min_words))
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(words)), repeated.__contains__)
            if is_repeated
        ]
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(repeated), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], deduplicated_text


def collect_sorted_rows(df):
    return sort_records(
        (*row[:4], list(map(tuple, row.repeats)), row[5]) for row in df.collect()
    )


def make_overlapping_documents(min_words):
    """Generate shared passages at and just below `min_words` at varying offsets, overlapping excerpts and periodic text."""
    rng = random.Random(min_words)
    source_words = random_text("source", 6 * min_words).split()
    texts = []
    for n in range(2 * min_words):
        passage = random_text(f"passage {n}", min_words - n % 2)
        texts += [
            f"{random_text((n, 1), n // 2)} {passage}\n{random_text((n, 2), 3)}",
            f"{random_text((n, 3), n % 7)}\t{passage}",
        ]
    for n in range(30):
        start = rng.randrange(len(source_words))
        texts.append(
            " ".join(
                [
                    f"own{n}",
                    *source_words[start : start + rng.randrange(2 * min_words)],
                    f"end{n}",
                ]
            )
        )
    texts += [
        f"{random_text((n, 4), n % 5)} {random_text('common', min_words + 5)} tail{n % 9} {n}"
        for n in range(90)
    ]
    texts += [random_text((n, 5), 60, vocabulary=2) for n in range(6)]
    texts += ["echo " * min_words, "again " * (min_words + 1), "tick tock " * 300]
    return list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(("min_words", "keep_first"), [(35, False), (10, True)])
@pytest.mark.parametrize("finder", REPEAT_REMOVERS)
def test_remove_repeats_matches_brute_force(spark, finder, min_words, keep_first):
    docs = [
        *make_overlapping_documents(min_words),
        *make_edge_case_documents(),
        (None, random_text("common", 60)),
    ]
    result_df = REPEAT_REMOVERS[finder](
        documents(spark, docs), min_words, keep_first=keep_first, single_spaces=True
    )
    assert collect_sorted_rows(result_df) == sort_records(
        brute_force_repeats(docs, min_words, keep_first)
    )


@pytest.mark.parametrize("finder", REPEAT_REMOVERS)
def test_remove_repeats_preserves_whitespace_of_remaining_words(spark, finder):
    docs = [
        (1, "a b c d"),
        (2, " x\n\na  b c\td y \n"),
        (3, " \n"),
        (4, None),
        (5, "a b c d"),
    ]
    result_df = REPEAT_REMOVERS[finder](
        documents(spark, docs), 4, keep_first=True
    ).select("doc_id", "text")
    assert sort_records(result_df.collect()) == [
        (1, "a b c d"),
        (2, " x\n\ny \n"),
        (3, " \n"),
        (4, ""),
        (5, ""),
    ]


def test_sort_for_shuffle_is_independent_of_input_order(spark):
    texts_df = select_keyed_texts(
        documents(spark, make_edge_case_documents())
    ).coalesce(1)
    forward_df, reversed_df = (
        spark.createDataFrame(texts_df.collect()[::step], texts_df.schema).coalesce(1)
        for step in (1, -1)
    )
    assert (
        sort_for_shuffle(forward_df).collect()
        == sort_for_shuffle(reversed_df).collect()
    )


def test_minimisers_sample_about_one_in_eighteen_suffixes():
    _, _, starts, positions, ends = sparse_suffixes.find_minimisers(
        Words.of(pa.array([random_text("sparse", 50_000)])), 50, 16
    )
    assert len(positions) == pytest.approx(50_000 / 18, rel=0.1)
    assert (ends - starts - 49).sum() == 50_000 - 49


def test_suffix_array_repeats_keeps_first_occurrence_of_each_passage(spark, data_dir):
    expected = brute_force_repeats(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 50, keep_first=True
    )
    expected_with_digests = [
        (*row[:5], hashlib.sha256(row[5].encode()).hexdigest()) for row in expected
    ]
    assert collect_sorted_rows(suffix_array_repeats(spark, data_dir)) == sort_records(
        expected_with_digests
    )
