"""Test frequent tag itemsets, connected components and PageRank against reference results."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tagatlas.operators import pagerank
from tagatlas.operators.components import connected_components
from tagatlas.plans.network.itemsets import mine_frequent_itemsets
from tests.frames import make_df, rows


def make_photos_df(spark, tag_lists):
    return make_df(spark, "user_tags string", [(",".join(tags),) for tags in tag_lists])


def test_itemset_min_support_is_relative_to_tagged_rows(spark):
    rng = random.Random(4)
    tag_lists = [rng.choices("aaabbcdefg", k=rng.randint(1, 7)) for _ in range(201)]
    support_counts = Counter(
        itemset
        for tags in tag_lists
        for size in (2, 3, 4)
        for itemset in itertools.combinations(sorted(set(tags)), size)
    )
    actual = mine_frequent_itemsets(
        make_photos_df(spark, [*tag_lists, *[["+"]] * 50]), one_in=20
    ).collect()
    assert {row[: row.set_size]: row.support for row in actual} == {
        itemset: n for itemset, n in support_counts.items() if n >= 11
    }


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1000, n) for n in range(900, 1000)]
    components_df = connected_components(
        make_df(
            spark,
            "a int, b int",
            [*chain_edges, *star_edges, *star_edges, (2000, 2000)],
        )
    )
    assert rows(components_df) == [
        *((n, 0, 401) for n in range(401)),
        *((n, 900, 101) for n in range(900, 1001)),
        (2000, 2000, 1),
    ]


def test_pagerank_matches_exact_solution_when_hub_is_sharded(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "LINKS_PER_SHARD", 4)
    edges = [
        *((0, n, n) for n in range(1, 20)),
        *((n, n + 1, 2) for n in range(19, 37)),
        (38, 39, 7),
    ]
    weights = np.zeros((40, 40))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(40) - 0.85 * weights / weights.sum(axis=0), np.full(40, 0.15 / 40)
    )
    _, degrees, scores = zip(
        *rows(pagerank.pagerank(make_df(spark, "a int, b int, weight int", edges))),
        strict=True
    )
    assert list(degrees) == np.count_nonzero(weights, axis=0).tolist()
    assert scores == pytest.approx(expected, rel=1e-8)
