"""Tests for table storage: updates, failure recovery and read consistency."""

import datetime
import random
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from tagatlas.operators.components import connected_components
from tagatlas.operators.pagerank import pagerank
from tagatlas.plans import counts, geography, rankings
from tagatlas.plans.counts.updates import add_dump_counts
from tagatlas.sources.tables import PHOTO_FIELDS, PHOTO_SCHEMA, load_table
from tagatlas.storage import files
from tagatlas.storage.count_table import open_count_table
from tagatlas.storage.keyed_table import KeyedTable, hash_bucket_expr
from tagatlas.storage.monthly_table import MonthlyTable
from tagatlas.storage.scratch import (
    materialize,
    materialized,
    release_materialized,
    new_scratch_path,
    get_checkpoint_folder,
)
from tests.comparison import run_reference_query
from tests.frames import make_df, rows

SCHEMA = "name string, value int"


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises when evaluated, to simulate a job failure."""
    return df.repartition(1).filter(raise_error(lit("stopped")).isNull())


@pytest.mark.parametrize("bucket_by", [None, "ascii(name) % 3 - 1"])
def test_updates_match_dict_model_across_compactions(spark, tmp_path, bucket_by):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], bucket_by, max_changes=2)
    model, rng = {}, random.Random(1)
    assert rows(table.read()) == []
    snapshots = []
    for step in range(7):
        deleted_key, *upserted_keys = rng.sample("abcde", 3)
        upserts = {
            name: [rng.randrange(9)] * rng.randint(1, 2) for name in upserted_keys
        }
        new_rows = [
            (name, value) for name, values in upserts.items() for value in values
        ]
        source_df = (
            make_df(spark, "source string", [(f"step {step}",)]) if step % 2 else None
        )
        table.update(
            make_df(spark, SCHEMA, new_rows),
            make_df(spark, "name string", [(deleted_key,)]),
            source_df,
        )
        model = {
            name: values for name, values in model.items() if name != deleted_key
        } | upserts
        snapshots.append(
            sorted((name, value) for name, values in model.items() for value in values)
        )
        assert rows(table.read()) == snapshots[-1]
    assert rows(table.read(as_of=3)) == snapshots[3]
    active_dirs = {path.rpartition("/")[0] for path in table.read().inputFiles()}
    assert len(active_dirs) <= 2 * (3 if bucket_by else 1)
    assert len(table.superseded()) >= 5
    assert not any(
        stale_dir in path
        for stale_dir in table.superseded()
        for path in [*active_dirs, *table.sources().inputFiles()]
    )
    assert rows(table.sources()) == [("step 1",), ("step 3",), ("step 5",)]


def test_failed_update_commits_neither_rows_nor_sources(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    update_df = make_df(spark, SCHEMA, [("a", 2)])
    source_df = make_df(spark, "source string", [("monday",)])
    with pytest.raises(PySparkException):
        table.update(make_failing_df(update_df), sources=source_df)
    assert (rows(table.read()), rows(table.sources())) == ([("a", 1)], [])
    table.update(update_df, sources=source_df)
    assert (rows(table.read()), rows(table.sources())) == ([("a", 2)], [("monday",)])


def test_concurrent_writes_to_same_version_are_detected(spark, tmp_path, monkeypatch):
    table, concurrent_writer = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["name"]) for _ in range(2)
    )
    monkeypatch.setattr(concurrent_writer, "next_number", lambda: 0)
    table.update(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(RuntimeError, match="more than one writer"):
        concurrent_writer.update(make_df(spark, SCHEMA, [("a", 2)]))
    assert rows(table.read()) == [("a", 1)]


def test_single_key_update_reads_and_compacts_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    large_df = spark.range(50_000).selectExpr("string(id) AS name", "1 AS value")
    KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], hash_bucket_expr(spark, "name")
    ).replace(large_df)
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert len({path.parent.name for path in initial_files}) == 16

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], max_changes=2)
    update_df = make_df(spark, SCHEMA, [("7", 2)])
    listing_spy = Mock(wraps=files.names_in)
    monkeypatch.setattr(files, "names_in", listing_spy)
    for _ in range(2):
        table.update(update_df)
    (compacted_file,) = table.read_around(update_df).inputFiles()
    assert {
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) - initial_files
    } == {compacted_file.split("/")[-2]}
    assert all(
        f"{tmp_path}/data/0" in call.args[1] for call in listing_spy.call_args_list
    )
    assert table.read().agg(count("*"), F.sum("value")).first() == (50_000, 50_001)


def test_bucket_overwrite_preserves_other_buckets_and_earlier_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], "length(name)")
    initial_rows = [("a", 1), ("b", 1), ("cc", 1)]
    table.update(make_df(spark, SCHEMA, initial_rows))
    table.update(
        table.by_bucket(make_df(spark, SCHEMA, [("a", 2), ("d", 2)])),
        whole_buckets=True,
    )
    assert rows(table.read()) == [("a", 2), ("cc", 1), ("d", 2)]
    assert len(table.read().inputFiles()) == 2
    assert rows(table.read(as_of=0)) == initial_rows


def test_incremental_load_skips_already_ingested_files(spark, odd_dir, boxes, tmp_path):
    dump_df = load_table(spark, odd_dir, "photo_lines")
    table = open_count_table(spark, str(tmp_path))
    for file_prefixes in ("c", "ac", "abc", "b"):
        add_dump_counts(
            table, dump_df.filter(col("file_name").rlike(f"/[{file_prefixes}]")), boxes
        )
    expected = run_reference_query("tag_count_by_country", odd_dir).to_pylist()
    assert rows(table.read()) == sorted(tuple(row.values()) for row in expected)
    assert table.next_number() == 3


def test_recount_after_edits_is_idempotent_and_deletes_zero_counts(
    spark, odd_dir, tmp_path
):
    changes = rows(counts.recount_after_edits(spark, odd_dir, str(tmp_path)))
    assert rows(counts.recount_after_edits(spark, odd_dir, str(tmp_path))) == changes
    stored_counts = {
        (country, tag): cnt
        for country, tag, cnt in open_count_table(spark, str(tmp_path)).read().collect()
    }
    assert any(new_cnt == 0 for *_, new_cnt in changes)
    assert all(
        stored_counts.get((country, tag)) == (new_cnt or None)
        for country, tag, _, new_cnt in changes
    )


def test_upsert_photos_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        counts.upsert_photos(spark, odd_dir, str(tmp_path))
    photo_table = KeyedTable(spark, str(tmp_path), PHOTO_SCHEMA, ["photo_id"])
    initial_df = photo_table.read(as_of=0)
    assert initial_df.columns == list(PHOTO_FIELDS)
    assert initial_df.count() == photo_table.read().count()
    assert initial_df.exceptAll(photo_table.read()).isEmpty()


def test_replace_month_atomically_overwrites_one_partition(spark, tmp_path):
    schema = "month_start date, value int"
    may = datetime.date(2019, 5, 1)
    june = datetime.date(2019, 6, 1)
    table = MonthlyTable(spark, str(tmp_path / "history"), schema)
    table.create(make_df(spark, schema, [(may, 1), (june, 1)]))
    update_df = make_df(spark, schema, [(may, 2), (june, 2)])
    table.replace_month(datetime.date(2019, 5, 17), update_df)
    with pytest.raises(PySparkException):
        table.replace_month(june, make_failing_df(update_df))
    assert rows(table.read()) == [(may, 2), (june, 1)]
    table.replace_month(june, update_df.limit(0))
    assert rows(table.read()) == [(may, 2)]


def test_recomputing_one_month_preserves_ranking_history(spark, odd_dir, tmp_path):
    history_dir = str(tmp_path / "history")
    history = rows(rankings.top_tags_by_month(spark, odd_dir, history_dir))
    assert (
        rows(
            rankings.top_tags_by_month(
                spark, odd_dir, history_dir, datetime.date(2016, 1, 1)
            )
        )
        == history
    )
    assert [path.parent.name for path in tmp_path.glob("history/*/revision=1")] == [
        "month_start=2016-01-01"
    ]


def test_null_country_gets_its_own_partition(spark, odd_dir, tmp_path):
    located_df = geography.assign_country(spark, odd_dir, str(tmp_path / "located"))
    countries = {row.country for row in located_df.collect()}
    assert {None, "01", "NA"} <= countries
    assert len(list(tmp_path.glob("located/country=*"))) == len(countries)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    with materialized(spark.range(3), spark) as materialized_df:
        path = materialized_df.inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_checkpoint_dir_is_required_except_in_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
    session.sparkContext.master = "local[2]"
    assert get_checkpoint_folder(session) == get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("loop", [connected_components, pagerank])
def test_iterative_algorithms_release_intermediate_scratch_tables(spark, loop):
    scratch_root = new_scratch_path(spark).rpartition("/")[0]
    existing_tables = set(files.names_in(spark, scratch_root))
    result_df = loop(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b", "1 AS weight")
    )
    assert len(set(files.names_in(spark, scratch_root)) - existing_tables) == 2
    assert len(result_df.collect()) == 41


def test_release_materialized_rejects_source_and_derived_dataframes(spark, small_dir):
    for df in (
        load_table(spark, small_dir, "photos"),
        materialize(spark.range(3)).select("id"),
    ):
        with pytest.raises(KeyError):
            release_materialized(df)


def test_qualify_path_normalizes_equivalent_paths(spark, tmp_path):
    equivalent_paths = [
        f"{tmp_path}/a",
        f"file:{tmp_path}/a/",
        f"file://{tmp_path}/b/../a",
    ]
    assert {files.qualify_path(spark, path) for path in equivalent_paths} == {
        f"file://{tmp_path}/a"
    }
    assert files.qualify_path(spark, "s3a://bucket/a//b/") == "s3a://bucket/a/b"
