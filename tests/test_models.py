"""Test the ML models for holdout accuracy, recovery of synthetic structure, and invariants on any input."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagatlas.functions.geo import is_valid_point
from tagatlas.functions.tags import parse_distinct_tags
from tagatlas.plans import models
from tagatlas.plans.inputs import load_located_photos
from tagatlas.plans.models.places import cluster_places
from tagatlas.sources.tables import load_table
from tests.frames import rows, write_tables
from tests.odd_tables import BOXES


def collect_tagged_rows(spark, data_dir):
    photos_df = load_located_photos(spark, data_dir, "left").withColumn(
        "tags", parse_distinct_tags(col("user_tags"))
    )
    selected_df = photos_df.select(
        "photo_id",
        "country",
        "longitude",
        "latitude",
        "tags",
        is_valid_point().alias("valid"),
    )
    return [row for row in selected_df.collect() if row.tags]


def make_photo(photo_id, tags, longitude=None, latitude=None, owner="someone"):
    return {
        "photo_id": photo_id,
        "user_nsid": owner,
        "user_tags": tags,
        "longitude": longitude,
        "latitude": latitude,
    }


def test_predict_country_outperforms_majority_class_baseline(spark, data_dir, tmp_path):
    examples = collect_tagged_rows(spark, data_dir)
    majority_class = statistics.mode(
        row.country for row in examples if row.country and row.photo_id % 5
    )
    predictions = models.predict_country(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row[:2] for row in predictions) == Counter(
        row[:2] for row in examples if not (row.country and row.photo_id % 5)
    )
    labelled_rows = [row for row in predictions if row.country]
    accuracy = statistics.mean(
        row.country == row.predicted_country for row in labelled_rows
    )
    baseline = statistics.mean(row.country == majority_class for row in labelled_rows)
    assert accuracy >= baseline + 0.5
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [
        pytest.approx((len(labelled_rows), accuracy, baseline))
    ]


def test_estimate_location_outperforms_median_point_baseline(spark, data_dir, tmp_path):
    examples = collect_tagged_rows(spark, data_dir)
    train_rows = [row for row in examples if row.valid and row.photo_id % 5]
    median_point = [
        statistics.median(row[axis] for row in train_rows)
        for axis in ("longitude", "latitude")
    ]
    estimates = models.estimate_location(spark, data_dir, str(tmp_path)).collect()
    assert len(estimates) == len(examples) - len(train_rows)
    assert all(abs(row.est_lon) <= 180 and abs(row.est_lat) <= 90 for row in estimates)
    labelled_rows = [row for row in estimates if row.longitude is not None]
    error = statistics.median(math.dist(row[1:3], row[3:]) for row in labelled_rows)
    baseline = statistics.median(
        math.dist(row[1:3], median_point) for row in labelled_rows
    )
    assert error <= baseline / 100
    report = rows(spark.read.parquet(str(tmp_path / "report")))
    assert report == [pytest.approx((len(labelled_rows), error, baseline), rel=0.02)]


def test_holdout_rows_do_not_leak_and_unseen_tags_get_predictions(spark, tmp_path):
    train_photos = [
        make_photo(1, "sun", 1, 1),
        make_photo(2, "sun", 1, 1),
        make_photo(3, "sea,sun", 15, 2),
    ]
    inference_photos = [
        make_photo(5, "secret", 15, 2),
        make_photo(-10, "Sea", 1, 1),
        make_photo(6, "secret", 999, 0),
        make_photo(6, "secret"),
    ]
    data_dir = write_tables(
        tmp_path,
        photos=[
            *train_photos,
            *inference_photos,
            make_photo(7, "%"),
            make_photo(8, None),
        ],
        country_boxes=BOXES,
    )
    assert rows(models.predict_country(spark, data_dir)) == [
        (-10, "ZZ", "BB"),
        (5, "BB", "ZZ"),
        *[(6, None, "ZZ")] * 2,
    ]
    assert rows(models.estimate_location(spark, data_dir)) == [
        (-10, 1, 1, 15, 2),
        (5, 15, 2, 1, 1),
        *[(6, None, None, 1, 1)] * 2,
    ]


@pytest.mark.parametrize(("folder", "margin"), [("data_dir", 0.4), ("odd_dir", None)])
def test_suggestions_are_in_vocabulary_exclude_input_and_recover_masked_tag(
    spark, request, tmp_path, folder, margin
):
    data_dir = request.getfixturevalue(folder)
    tags_by_photo = defaultdict(set)
    for row in collect_tagged_rows(spark, data_dir):
        tags_by_photo[row.photo_id].update(row.tags)
    tag_counts = Counter(
        tag for photo_id, tags in tags_by_photo.items() if photo_id % 5 for tag in tags
    )
    popular_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    suggestions = defaultdict(list)
    for photo_id, rank, tag in rows(
        models.suggest_tags(spark, data_dir, str(tmp_path))
    ):
        suggestions[photo_id].append(tag)
        assert rank == len(suggestions[photo_id])
    assert set(suggestions) == {
        photo_id
        for photo_id, tags in tags_by_photo.items()
        if photo_id % 5 == 0 and len(tags) > 1
    }

    hits = []
    baseline_hits = []
    suggestions_by_input = {}
    for photo_id, tags in suggestions.items():
        input_tags = sorted(tags_by_photo[photo_id])
        masked_tag = input_tags.pop(photo_id // 5 % len(input_tags))
        assert len(set(tags) & tag_counts.keys() - set(input_tags)) == 10
        assert suggestions_by_input.setdefault(tuple(input_tags), tags) == tags
        hits.append(masked_tag in tags)
        baseline_hits.append(
            masked_tag
            in itertools.islice(
                (tag for tag in popular_tags if tag not in input_tags), 10
            )
        )
    hit_rates = statistics.mean(hits), statistics.mean(baseline_hits)
    assert margin is None or hit_rates[0] >= hit_rates[1] + margin
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [
        pytest.approx((len(hits), *hit_rates))
    ]


def test_suggest_tags_returns_all_candidates_when_vocabulary_is_small(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        photos=[
            make_photo(1, "a,b"),
            make_photo(2, "c"),
            make_photo(3, "c"),
            make_photo(5, "a,b,new"),
        ],
    )
    assert rows(models.suggest_tags(spark, data_dir)) == [(5, 1, "b"), (5, 2, "c")]


def squared_distances(points, centres):
    return ((points[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)


@pytest.mark.parametrize("source", ["data_dir", "odd_dir", "one_cell"])
def test_place_clusters_converge_and_match_or_beat_densest_cell_baseline(
    spark, request, source
):
    if source == "one_cell":
        photos_df = spark.range(900).selectExpr(
            "id % 300 / 40 AS longitude", "id % 300 % 7 / 1 AS latitude"
        )
        clusters = rows(cluster_places(photos_df))
    else:
        photos_df = load_table(spark, request.getfixturevalue(source), "photos")
        clusters = rows(models.place_clusters(spark, request.getfixturevalue(source)))
    points = np.array(
        photos_df.filter(is_valid_point()).select("longitude", "latitude").collect()
    )
    centres = [cluster[1:3] for cluster in clusters]
    assert centres == sorted(set(centres))
    assert len(centres) == min(50, len(set(map(tuple, points))))

    sq_distances = squared_distances(points, centres)
    cluster_masks = [sq_distances.argmin(axis=1) == n for n in range(len(centres))]
    assert [(cluster[0], *cluster[3:]) for cluster in clusters] == [
        (n, mask.sum(), pytest.approx(sq_distances[mask, n].sum()))
        for n, mask in enumerate(cluster_masks)
    ]
    sse = sq_distances.min(axis=1).sum()
    cluster_means = [points[mask].mean(axis=0) for mask in cluster_masks]
    assert squared_distances(points, cluster_means).min(axis=1).sum() >= 0.99 * sse
    points_by_cell = defaultdict(list)
    for point in points:
        points_by_cell[tuple(np.floor(point / 10))].append(point)
    densest_cells = sorted(
        points_by_cell, key=lambda cell: (-len(points_by_cell[cell]), cell)
    )[:50]
    assert (
        sse
        <= squared_distances(
            points, [np.mean(points_by_cell[cell], axis=0) for cell in densest_cells]
        )
        .min(axis=1)
        .sum()
    )


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write photos on 20 topics, with even-numbered topics in ZZ. Each topic has two synonyms that never co-occur."""
    rng, photos = random.Random(6), []
    for n in range(3000):
        topic = n % 20
        tags = [
            f"{topic}-{word}"
            for word in [rng.choice(["one", "other"]), *rng.sample("abcdefghij", 3)]
        ]
        photos.append(
            make_photo(
                n,
                ",".join([*tags, f"private{n}"]),
                15 if topic % 2 else 1,
                1,
                owner=f"owner{n % 301}",
            )
        )
    edge_case_photos = [
        make_photo(-1, None),
        make_photo(-2, "%"),
        make_photo(-3, "unheard", 17, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("themed"),
        photos=photos + edge_case_photos,
        country_boxes=BOXES,
    )


@pytest.mark.parametrize("query", models.__all__)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert rows(getattr(models, query)(spark, empty_dir)) == []
