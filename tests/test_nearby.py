"""Test the k-nearest-neighbour search for other owners' photos against brute force."""

import math
import random

import pytest

from tagatlas.operators import nearby
from tagatlas.plans.geography import nearby_photos
from tests.frames import make_df, rows, write_tables

SCHEMA = "photo_id bigint, user_nsid string, longitude double, latitude double"


def assign_photo_ids(records):
    ids = random.Random(3).sample(range(-len(records), len(records)), len(records))
    return [(photo_id, *record) for photo_id, record in zip(ids, records, strict=True)]


def brute_force_neighbours(photos, k, radius):
    expected = []
    for photo_id, owner, x, y in photos:
        candidates = (
            (math.sqrt((v - y) * (v - y) + (u - x) * (u - x)), other_id)
            for other_id, other_owner, u, v in photos
            if other_owner != owner
        )
        nearest = sorted(
            candidate for candidate in candidates if candidate[0] <= radius
        )[:k]
        expected += [
            (photo_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, 1)
        ]
    return sorted(expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("k", "leaf_photos"), [(10, 64), (2, 1)])
def test_handles_dense_clusters_duplicate_points_and_ties(spark, k, leaf_photos):
    rng = random.Random(5)
    wide_cluster = [
        (rng.choice("aaabcdef"), rng.gauss(0, 0.05), rng.gauss(0, 0.05))
        for _ in range(500)
    ]
    duplicate_points = [
        (rng.choice("aaaaaaabc"), rng.choice([0.0, -0.0]), 0.0) for _ in range(150)
    ]
    grid_points = [
        (rng.choice("ab"), 7 + x / 64, -3 + y / 64)
        for x in range(16)
        for y in range(16)
    ]
    skewed_cluster = [
        ("bulk" if n > 3 else "guest", rng.gauss(50, 1e-6), rng.gauss(9, 1e-6))
        for n in range(300)
    ]
    photos = assign_photo_ids(
        wide_cluster + duplicate_points + grid_points + skewed_cluster
    )
    neighbours_df = nearby.find_nearest_from_other_owners(
        make_df(spark, SCHEMA, photos), k, 0.1, leaf_photos
    )
    assert rows(neighbours_df) == brute_force_neighbours(photos, k, 0.1)


def test_adjacent_dense_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    candidate_counts = []
    original_prune = nearby._prune
    monkeypatch.setattr(
        nearby,
        "_prune",
        lambda df, k: candidate_counts.append(df.count()) or original_prune(df, k),
    )
    records = [
        (owner, rng.gauss(x, 1e-3), rng.gauss(1.1, 1e-3))
        for owner, x in [("a", 1.1), ("b", 1.12)] * 5000
    ]
    assert nearby.find_nearest_from_other_owners(
        make_df(spark, SCHEMA, assign_photo_ids(records)), 10, 0.1
    ).count() == 10 * len(records)
    assert sum(candidate_counts) < 300 * len(records)


def test_handles_duplicate_ids_radius_boundary_and_antimeridian(spark, tmp_path):
    records = [
        (1, "a", 0.0, 0.0),
        (1, "a", 0.0, 0.0),
        (1, "b", 0.0, 0.0),
        (1, "c", 0.05, -1.0),
        (1, "d", math.nan, 0.0),
        (2, "b", 0.1, 0.0),
        (3, "a", 0.0, -0.0625),
        (4, "A", None, 0.0),
        (5, "a", 180.0, 0.0),
        (6, "b", -180.0, 0.0),
    ]
    columns = ("photo_id", "user_nsid", "longitude", "latitude")
    data_dir = write_tables(
        tmp_path, photos=[dict(zip(columns, record, strict=True)) for record in records]
    )
    assert rows(nearby_photos(spark, data_dir)) == [(1, 1, 2, 0.1), (2, 1, 1, 0.1)]


def test_dense_area_shuffles_fewer_candidates_than_output_rows(spark, monkeypatch):
    rng = random.Random(9)
    candidate_counts = []
    original_prune = nearby._prune
    monkeypatch.setattr(
        nearby,
        "_prune",
        lambda df, k: candidate_counts.append(df.count()) or original_prune(df, k),
    )
    photos = assign_photo_ids(
        [
            (f"owner{n % 50}", rng.uniform(1.05, 1.1), rng.uniform(1.05, 1.1))
            for n in range(1500)
        ]
    )
    assert rows(
        nearby.find_nearest_from_other_owners(make_df(spark, SCHEMA, photos), 10, 0.1)
    ) == brute_force_neighbours(photos, 10, 0.1)
    assert sum(candidate_counts) < 10 * len(photos)


def test_subcells_do_not_collide_with_distant_cells(spark):
    rng = random.Random(11)
    dense_cluster = [
        (f"owner{n}", rng.uniform(0.21, 0.39), rng.uniform(0.21, 0.39))
        for n in range(400)
    ]
    photos = assign_photo_ids(
        dense_cluster + [("far", 0.3, 2.1 + n / 5) for n in range(10)]
    )
    assert rows(
        nearby.find_nearest_from_other_owners(
            make_df(spark, SCHEMA, photos), 2, 0.1, 64
        )
    ) == brute_force_neighbours(photos, 2, 0.1)
