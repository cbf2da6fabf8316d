"""Test the physical plan properties that the jobs rely on at scale."""

import datetime
import re

import pyarrow.parquet as pq
import pytest

from tagatlas.operators.boxes import assign_country
from tagatlas.operators.joins import BROADCAST_ROWS_CONFIG_KEY, join_aggregate
from tagatlas.plans import corpus, geography, network, rankings, tagging
from tagatlas.plans.counts import tallies
from tagatlas.plans.inputs import extract_located_tags, load_located_tags
from tagatlas.plans.rankings.trends import rank_by_month, filter_by_month_taken
from tagatlas.session import session_settings
from tagatlas.sinks.tables import write_table
from tagatlas.sources.tables import load_table
from tests.frames import rows

# Lower the thresholds so that the test data is treated as large and skewed.
LARGE_INPUT_SETTINGS = {
    BROADCAST_ROWS_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_load_located_tags_avoids_shuffle_and_prunes_columns(spark, small_dir):
    plan = executed_plan(load_located_tags(spark, small_dir).select("country", "tag"))
    assert "ShuffleQueryStage" not in plan
    assert (
        "ReadSchema: struct<user_tags:string,longitude:double,latitude:double>" in plan
    )
    assert not re.search(
        r"[-:] (Project|Filter|Generate|BroadcastHashJoin)", plan
    ), "an operator is not compiled"


def test_raw_line_is_split_only_once(spark, small_dir):
    tags_df = extract_located_tags(
        load_table(spark, small_dir, "photo_lines"),
        load_table(spark, small_dir, "country_boxes"),
    )
    assert executed_plan(tags_df).count("split(line") == 1


def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(rankings.ranked_lists(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        geography.contested_boxes,
        geography.nearest_box_fallback,
        rankings.distinctive_tags,
    ],
)
def test_large_inputs_avoid_broadcast_and_cartesian_joins(spark, small_dir, query):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        assert not re.search(
            "Broadcast|Cartesian|Python", executed_plan(query(spark, small_dir))
        )


def test_month_filter_is_pushed_down_to_scan(spark, small_dir):
    ranked_df = rank_by_month(
        filter_by_month_taken(
            load_located_tags(spark, small_dir), datetime.date(2016, 12, 9)
        )
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(ranked_df)
    assert (
        "GreaterThanOrEqual(date_taken,2016-12-01T00:00), LessThan(date_taken,2017-01-01T00:00)"
        in plan
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("broadcast_rows", "n_sorts"), [("1000", 1), ("0", 2)])
def test_sort_counts_writes_in_global_order_without_extra_sorts(
    spark, small_dir, monkeypatch, broadcast_rows, n_sorts
):
    plans = []

    def capture_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(tallies, "write_table", capture_plan_and_write)
    with session_settings(spark, {BROADCAST_ROWS_CONFIG_KEY: broadcast_rows}):
        paths = sorted(tallies.sort_counts(spark, small_dir).inputFiles())
    positions = [
        pos for path in paths for pos in pq.read_table(path)["pos"].to_pylist()
    ]
    assert len(paths) > 4
    assert positions == list(
        range(1, load_table(spark, small_dir, "tag_tallies").count() + 1)
    )
    assert len(set(re.findall(r"rangepartitioning\((\w+)", plans[0]))) == n_sorts


@pytest.mark.parametrize(
    ("query", "n_scans"), [(geography.country_summary, 0), (tagging.tag_count_cube, 1)]
)
def test_summaries_scan_photos_once_or_reuse_materialized_scan(
    spark, small_dir, query, n_scans
):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*longitude",
                executed_plan(query(spark, small_dir)),
            )
        )
        == n_scans
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    ids_df = spark.range(0, 30_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        assert "skew=true" in executed_plan(
            join_aggregate(facts_df, facts_df.groupBy("key").count(), "key")
        )


def test_both_shuffled_box_joins_use_skew_join_for_hot_cell(spark, boxes):
    points_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id / 1e4 AS longitude", "1d AS latitude"
    )
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        assert executed_plan(assign_country(points_df, boxes)).count("skew=true") == 2


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query", [corpus.word_ranks, geography.country_flows, network.related_tags]
)
def test_generated_ids_are_stable_after_shuffle_output_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    before = rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(result_df) == before
