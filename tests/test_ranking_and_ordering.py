"""Tests for top-K rankings and global ordering across partitions."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tagatlas.operators.ranking import (
    ranked_lists,
    top_k_per_group,
    top_k_pruned,
    top_tags,
)
from tagatlas.plans import corpus, counts
from tagatlas.sources.tables import TAG_COUNT_SCHEMA
from tests.frames import make_df, rows


def collect_ranking(spark, tag_counts, k):
    ranked_df = top_k_per_group(
        make_df(spark, TAG_COUNT_SCHEMA, [("FR", *row) for row in tag_counts]),
        ["country"],
        k,
    )
    return [(tag, cnt) for _, tag, cnt in rows(ranked_df.select("rnk", "tag", "cnt"))]


def test_top_k_breaks_ties_by_tag_and_ranks_duplicates_separately(spark):
    assert collect_ranking(spark, [("b", 5), ("a", 5), (None, 5), ("d", 9)], 3) == [
        ("d", 9),
        ("a", 5),
        ("b", 5),
    ]
    assert collect_ranking(spark, [("a", 3), ("a", 3), ("b", 5)], 5) == [
        ("b", 5),
        ("a", 3),
        ("a", 3),
    ]


@pytest.mark.parametrize(
    ("k", "length"), [(0, 10), (-1, 10), (1, 1), (1001, 1001), (2**40, 1200)]
)
def test_top_k_is_prefix_of_full_sort(spark, k, length):
    tag_counts = [(f"t{n:04d}", n % 7) for n in range(1200)]
    assert (
        collect_ranking(spark, tag_counts, k)
        == sorted(tag_counts, key=lambda row: (-row[1], row[0]))[:length]
    )


def test_k_must_be_an_integer(spark):
    with pytest.raises(TypeError):
        collect_ranking(spark, [], 2.5)


def test_ranked_lists_are_ordered_by_rank_not_alphabetically(spark):
    counts_df = make_df(
        spark, TAG_COUNT_SCHEMA, [("FR", "a", 5), ("FR", "z, y", 10), ("BE", "a", 1)]
    )
    assert rows(ranked_lists(top_k_per_group(counts_df, ["country"]))) == [
        ("BE", 1, "a:1"),
        ("FR", 2, "z, y:10, a:5"),
    ]


def test_pruned_top_k_is_approximate_across_shards_and_exact_on_one_shard(spark):
    shards = {0: "aaabbbcccxx", 1: "dddeeefffxx"}
    occurrences = make_df(
        spark,
        "shard int, country string, tag string",
        [(n, "FR", tag) for n, tags in shards.items() for tag in tags],
    )
    assert rows(top_tags(occurrences, ["country"], 1)) == [("FR", 1, "x", 4)]
    assert rows(top_k_pruned(occurrences, "shard", 1)) == [("FR", 1, "a", 3)]
    assert rows(top_k_pruned(occurrences.withColumn("shard", lit(0)), "shard", 1)) == [
        ("FR", 1, "x", 4)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("query", "column"), [(counts.sort_counts, "pos"), (corpus.word_index, "word")]
)
def test_sorted_exports_are_globally_ordered_across_part_files(
    spark, small_dir, tmp_path, query, column
):
    query(spark, small_dir, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("part-*"))
    values = [
        value
        for path in part_files
        for value in pq.read_table(path)[column].to_pylist()
    ]
    assert len(part_files) > 1
    assert values == sorted(values)
