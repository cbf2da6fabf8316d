"""Tests for phrase and proximity search in the positional index, compared with a brute-force scan."""

import random
import re

import pytest

from tagatlas.llm.decontamination import measure_contamination, drop_contaminated
from tagatlas.llm.positional_index import PositionalIndex, build_index, find_matches
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    sort_records,
    random_text,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"
RNG = random.Random(1)
DOCS = [
    (n, random_text(n, RNG.randrange(40), vocabulary=7)) for n in range(80)
] + make_edge_case_documents()
ITEMS = [
    (n, random_text(f"item {n}", RNG.randint(3, 9), vocabulary=8).upper())
    for n in range(14)
]
ITEMS += [
    (20, None),
    (21, "?!"),
    (22, "one."),
    (22, "one."),
    (22, "▁MARK "),
    (None, random_text("twice", 5)),
]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
            matched += word == phrase[matched]
            if matched == len(phrase):
                yield range(start, pos + 1)
                break


def brute_force_contamination(width, slop):
    for doc_id, text in DOCS:
        words = terms(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, item_terms in (
            (item_id, terms(item_text))
            for item_id, item_text in ITEMS
            if terms(item_text)
        ):
            for start in range(max(1, len(item_terms) - width + 1)):
                for span in find_phrase_matches(
                    words, item_terms[start : start + width], slop
                ):
                    hit_positions.update(span)
                    matched_item_ids.add(str(item_id))
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_item_ids - {"None"}
        )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    build_index(documents(spark, DOCS), path, segment_bytes=4000)
    return PositionalIndex.load(spark, path)


def test_index_has_one_position_per_word(index):
    postings = index.postings.filter("term != ''").collect()
    assert len({row.segment for row in postings}) > 3
    assert len(
        {(row.segment, pos) for row in postings for pos in row.positions}
    ) == sum(len(terms(t)) for _, t in DOCS)


@pytest.mark.parametrize(("width", "slop"), [(4, 0), (10, 0), (5, 3)])
def test_contamination_matches_brute_force(spark, index, width, slop):
    actual = (
        measure_contamination(index, table(spark, ITEM_SCHEMA, ITEMS), width, slop)
        .drop("matches")
        .collect()
    )
    assert sort_records(actual) == sort_records(brute_force_contamination(width, slop))
    assert 3 < sum(row.n_hit > 0 for row in actual) < len(actual) - 10


def test_matches_are_independent_of_block_size(spark, index):
    items_df = table(spark, ITEM_SCHEMA, ITEMS)
    multi_block_df = find_matches(index, items_df, 4, block_bytes=60)
    single_block_df = find_matches(index, items_df, 4)
    assert sort_records(multi_block_df.collect()) == sort_records(
        single_block_df.collect()
    )


def test_phrase_does_not_match_across_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "b a"), (2, "b a"), (2, "A, b"), (3, None)]
    ).coalesce(1)
    clean_df = drop_contaminated(docs_df, table(spark, ITEM_SCHEMA, [(1, "a b")]))
    assert clean_df.columns == docs_df.columns
    assert sort_records(clean_df.select("doc_id", "text").collect()) == [
        (1, "b a"),
        (2, "b a"),
        (3, None),
    ]


def test_empty_benchmark_produces_no_hits(spark, index):
    assert {
        row.n_hit
        for row in measure_contamination(index, table(spark, ITEM_SCHEMA, [])).collect()
    } == {0}
