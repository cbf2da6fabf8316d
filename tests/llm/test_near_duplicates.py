"""Tests for HyperMinHash sketches and near-duplicate grouping, compared with a brute-force pairwise search."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tagatlas.llm import near_duplicates
from tagatlas.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    estimate_jaccard,
    expected_collisions,
)
from tagatlas.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    sort_records,
    random_text,
    split_words,
)


def shingles(text):
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_duplicate_groups(docs, threshold):
    shingle_sets, group_labels = [shingles(text) for _, text in docs], list(
        range(len(docs))
    )
    for a, b in itertools.combinations(range(len(docs)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and n_common >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            group_labels = [
                group_labels[a] if label == group_labels[b] else label
                for label in group_labels
            ]
    for (doc_id, _), doc_shingles, label in zip(
        docs, shingle_sets, group_labels, strict=True
    ):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(docs, group_labels, strict=True)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(doc_shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_jaccard_estimates_are_accurate_for_short_and_long_texts():
    rng = random.Random(1)
    for length in (30, 400, 20_000):
        texts = [
            apply_random_edits(
                random_text("base", length), length * edit_pct // 100, rng
            )
            for edit_pct in (0, 0, 1, 4, 10, 100)
        ]
        shingle_sets, exact_sets = ShingleSets.of(pa.array(texts), 5), [
            shingles(text) for text in texts
        ]
        assert shingle_sets.sizes.tolist() == [len(exact) for exact in exact_sets]
        estimates = estimate_jaccard(
            shingle_sets.registers()[0],
            shingle_sets.sizes[0],
            shingle_sets.registers(),
            shingle_sets.sizes,
        )
        assert estimates == pytest.approx(
            [
                len(exact_sets[0] & exact) / len(exact_sets[0] | exact)
                for exact in exact_sets
            ],
            abs=0.1,
        )


def test_expected_collisions_match_observed_for_unrelated_texts():
    registers = ShingleSets.of(
        pa.array([random_text(n, 2004) for n in range(200)]), 5
    ).registers()
    collisions = ((registers[:, None] == registers) & (registers != 0)).sum(axis=2)
    expected = expected_collisions(2000, np.array([2000]))[0]
    assert collisions[np.triu_indices(200, 1)].mean() == pytest.approx(
        expected, rel=0.15
    )


def test_empty_registers_do_not_cause_band_key_collisions():
    keys = band_keys(
        ShingleSets.of(pa.array([random_text(n, 6) for n in range(50)]), 5).registers(),
        6,
    )
    assert len(np.unique(keys)) == keys.size


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("threshold", "block_shingles"), [("0.8", 500_000), ("0.85", 5_000)]
)
def test_groups_match_brute_force(spark, threshold, block_shingles):
    rng = random.Random(2)
    cluster = [random_text("crowd", 150)]
    chain = [random_text("chain", 120)]
    for _ in range(150):
        cluster.append(
            apply_random_edits(rng.choice(cluster[:20]), rng.randrange(5), rng)
        )
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    # The shorter texts contain 16 and 17 of the 20 shingles, so their similarities fall exactly on the two thresholds.
    boundary_texts = [
        " ".join(random_text(n, 24).split()[:length])
        for n in (20, 21)
        for length in (24, n)
    ]
    texts = [
        *cluster,
        *chain,
        *boundary_texts,
        *["Same  few words", "same few WORDS"] * 20,
        "É",
        "é",
    ]
    docs = [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *make_edge_case_documents(),
        (None, cluster[0]),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, docs),
        SimilarityConfig(float(threshold), block_shingles=block_shingles),
    )
    assert sort_records(groups_df.collect()) == sort_records(
        brute_force_duplicate_groups(docs, threshold)
    )


def test_large_buckets_of_near_copies_and_templated_pages_avoid_all_pairs_tiling(
    spark, monkeypatch
):
    near_copies = [f"{random_text('copied', 100)} {n}" for n in range(300)]
    templated_pages = [
        f"{random_text('template', 100)} {random_text(n, 20)}" for n in range(300)
    ]
    original_link_tiles = near_duplicates._link_tiles
    tile_row_counts = []

    def spy_link_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_link_tiles", spy_link_tiles)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(near_copies + templated_pages)),
        SimilarityConfig(block_shingles=10_000),
    )
    assert sorted(row.component_id for row in groups_df.collect()) == [0] * 300 + list(
        range(300, 600)
    )
    assert 600 < tile_row_counts[0] < 1300
    assert tile_row_counts[1] == 0


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text("kept", 100)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (4, "other"),
            (5, None),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 6]
