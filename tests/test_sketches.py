"""Tests comparing sketch estimates with exact results, on inputs large enough to exceed sketch capacity."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count, count_distinct

from tagatlas.operators.tags import count_tags, tag_occurrences
from tagatlas.plans import sketches
from tagatlas.plans.inputs import load_located_photos, load_located_tags
from tagatlas.plans.sketches.count_min import (
    DEPTH,
    WIDTH,
    estimate_counts,
    merge_sketches,
    build_count_min_sketch,
)
from tagatlas.plans.sketches.countries import (
    QUANTILES,
    estimate_distinct_counts,
    estimate_coordinate_percentiles,
    build_distinct_sketches,
)
from tagatlas.plans.sketches.frequent import estimate_top_tags, find_heavy_hitter_words
from tests.comparison import run_reference_query
from tests.frames import rows


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Return located photos with one tag each, where tag frequencies follow a Zipf-like distribution."""
    return spark.range(0, 300_000, numPartitions=11).selectExpr(
        "if(id % 7 = 0, 'BB', 'ZZ') AS country",
        "string(int(pow(1e7, pmod(xxhash64(id), 1000000) / 1e6))) AS user_tags",
        "string(id % 30011) AS user_nsid",
        "double(id % 9973) AS longitude",
        "sqrt(id) AS latitude",
    )


def counts_by_country(occurrences):
    counts = defaultdict(Counter)
    for row in count_tags(occurrences, "country").toArrow().to_pylist():
        counts[row["country"]][row["tag"]] = row["cnt"]
    return counts


def test_top_tag_estimates_are_within_error_bound(spark, odd_dir, long_tailed):
    for estimates_df, occurrences in [
        (sketches.approx_top_tags(spark, odd_dir), load_located_tags(spark, odd_dir)),
        (estimate_top_tags(tag_occurrences(long_tailed)), tag_occurrences(long_tailed)),
    ]:
        actual = rows(estimates_df)
        for country, exact in counts_by_country(occurrences).items():
            max_error = exact.total() / 1000
            estimated = {
                tag: est_cnt for code, _, tag, est_cnt, _ in actual if code == country
            }
            assert {row[-1] for row in actual if row[0] == country} == {exact.total()}
            assert list(estimated) == sorted(
                estimated, key=lambda tag: (-estimated[tag], tag)
            )
            assert all(
                abs(est_cnt - exact[tag]) <= max_error
                for tag, est_cnt in estimated.items()
            )
            max_omitted = max(
                (cnt for tag, cnt in exact.items() if tag not in estimated), default=0
            )
            assert max_omitted <= (
                min(exact[tag] for tag in estimated) + 2 * max_error
                if len(estimated) == 10
                else max_error
            )


def test_heavy_hitters_include_all_frequent_words_and_exclude_rare_words(
    spark, odd_dir, long_tailed
):
    lines = long_tailed.select(col("user_tags").alias("line"))
    for estimates_df, exact_table in [
        (
            sketches.heavy_hitter_words(spark, odd_dir),
            run_reference_query("word_count", odd_dir),
        ),
        (find_heavy_hitter_words(lines), lines.groupBy("line").count().toArrow()),
    ]:
        exact = Counter(dict(row.values() for row in exact_table.to_pylist()))
        total, actual = exact.total(), estimates_df.collect()
        assert {word for word, cnt in exact.items() if cnt >= total / 1000} <= {
            row.word for row in actual
        }
        for word, est_cnt, reported_total in actual:
            assert reported_total == total
            assert exact[word] >= 0.0008 * total
            assert abs(est_cnt - exact[word]) <= total / 10_000


def test_count_min_never_undercounts_and_merges_exactly(long_tailed):
    counts = count_tags(tag_occurrences(long_tailed), "country")
    sketch = build_count_min_sketch(counts)
    partial_sketches = build_count_min_sketch(counts.where("tag < '5'")).unionByName(
        build_count_min_sketch(counts.where("tag >= '5'"))
    )
    assert sketch.exceptAll(merge_sketches(partial_sketches)).isEmpty()
    assert sketch.count() <= DEPTH * WIDTH
    error_stats = (
        estimate_counts(counts, sketch)
        .selectExpr("min(est_cnt - cnt)", "avg(int(est_cnt - cnt <= 30))")
        .first()
    )
    assert error_stats[0] >= 0
    assert error_stats[1] >= 0.99


def test_tag_lookup_returns_count_for_every_requested_key(spark, odd_dir):
    exact = counts_by_country(load_located_tags(spark, odd_dir))
    lookup_keys = sorted(
        (row["country"], row["tag"])
        for row in run_reference_query("merge_counts", odd_dir).to_pylist()
    )
    assert rows(sketches.approx_tag_lookup(spark, odd_dir)) == [
        (code, tag, exact[code][tag]) for code, tag in lookup_keys
    ]


def test_distinct_count_sketches_merge_across_batches(spark, odd_dir, long_tailed):
    batch_sketches = [
        build_distinct_sketches(long_tailed.where(predicate))
        for predicate in ("latitude < 300", "latitude >= 300")
    ]
    for estimates_df, located_df in [
        (
            sketches.approx_country_distincts(spark, odd_dir),
            load_located_photos(spark, odd_dir),
        ),
        (
            estimate_distinct_counts(batch_sketches[0].unionByName(batch_sketches[1])),
            long_tailed,
        ),
    ]:
        distinct_tags = dict(
            tag_occurrences(located_df)
            .rollup("country")
            .agg(count_distinct("tag"))
            .collect()
        )
        exact = rows(
            located_df.rollup("country").agg(count("*"), count_distinct("user_nsid"))
        )
        assert rows(estimates_df) == [
            (
                country,
                records,
                *(
                    pytest.approx(n, rel=0.05)
                    for n in (distinct_tags.get(country, 0), distinct_users)
                ),
            )
            for country, records, distinct_users in exact
        ]


def test_coordinate_percentiles_are_input_values_within_rank_error(
    spark, odd_dir, long_tailed
):
    for estimates_df, located_df in [
        (
            sketches.approx_country_extents(spark, odd_dir),
            load_located_photos(spark, odd_dir),
        ),
        (estimate_coordinate_percentiles(long_tailed), long_tailed),
    ]:
        points = (
            located_df.selectExpr("country", "longitude AS lon", "latitude AS lat")
            .toArrow()
            .to_pandas()
        )
        actual = {row.country: row for row in estimates_df.collect()}
        for country, country_points in points.groupby("country"):
            n = len(country_points)
            assert actual[country].records == n
            for axis in ("lon", "lat"):
                values = sorted(country_points[axis])
                for name, quantile in QUANTILES.items():
                    estimate = actual[country][f"{axis}_{name}"]
                    lower_rank = bisect.bisect_left(values, estimate)
                    upper_rank = bisect.bisect_right(values, estimate)
                    assert lower_rank < upper_rank
                    assert lower_rank <= (quantile + 0.002) * n + 1
                    assert upper_rank >= (quantile - 0.002) * n - 1


@pytest.mark.parametrize("query", sketches.__all__)
def test_sketch_queries_handle_empty_tables(spark, empty_dir, query):
    expected = [(None, 0, 0, 0)] if query == "approx_country_distincts" else []
    assert rows(getattr(sketches, query)(spark, empty_dir)) == expected
