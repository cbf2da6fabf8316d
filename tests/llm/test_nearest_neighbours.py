"""Tests for k-means tree nearest-neighbour search, compared with brute-force k-NN."""

import math

import numpy as np
import pytest

from tagatlas.llm.kmeans_tree import KMeansTree
from tagatlas.llm.nearest_neighbours import build_index, calibrate_leaf_visits, search
from tagatlas.llm.queries import tree_neighbours
from tests.llm.corpora import read_stored_rows, table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id][0], axis=1)
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, 1)
        )


def recall(actual, ground_truth):
    distances = {
        (query_id, vec_id): score for query_id, _, vec_id, score in ground_truth
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert len(actual) == len(distances)
    assert all(
        math.isclose(row.score, distances[row.query_id, row.vec_id], rel_tol=1e-12)
        for row in hits
    )
    return len(hits) / len(distances)


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(1).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10, seed=0)
    assert np.bincount(tree.assign(points)).max() <= 10
    for point, leaf in zip(points[:20], tree.assign(points[:20]), strict=True):
        leaves = list(tree.best_bins(point))
        assert (leaves[0], sorted(leaves)) == (leaf, list(range(tree.n_leaves)))


@pytest.mark.usefixtures("many_partitions")
def test_sample_calibration_generalizes_to_all_queries_and_skips_most_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 12))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 12)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(spark, SCHEMA, rows)
    index = build_index(vectors_df, 4, 16, sample_values=24_000, shard_rows=300)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 6000
    assert max(shard_sizes) < 400
    leaf_visits, sample_recall = calibrate_leaf_visits(
        index, queries_df, 10, n_queries=100
    )
    assert sample_recall >= 0.96
    assert leaf_visits < index.tree.n_leaves / 5
    assert (
        recall(
            search(index, queries_df, 10, leaf_visits).collect(),
            brute_force_knn(rows, range(0, 6000, 10), 10),
        )
        >= 0.9
    )


@pytest.mark.usefixtures("small_batches")
def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (7, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (9, [1.0, 0.0]),
        *[(0, [1.0, 0.0]), (4, [5.0, 0.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark,
        SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 0.0])],
    )
    actual = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 100"), 10
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 7, 1.0),
        (0, 4, 4, 4.0),
        (0, 5, 4, 4.0),
    ]


def test_recall_on_embeddings_table(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    ground_truth = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
    )
    assert recall(tree_neighbours(spark, data_dir).collect(), ground_truth) >= 0.9
