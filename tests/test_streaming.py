"""Tests for streaming jobs with restarts, late data and corrections."""

import datetime
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagatlas import streaming
from tagatlas.plans.inputs import extract_located_tags
from tagatlas.plans.jobs.word_job import run_word_count
from tagatlas.sources.tables import load_table, table_path
from tagatlas.storage.keyed_table import KeyedTable
from tagatlas.streaming.boards import TopTagLeaderboard, TrendingLeaderboard
from tagatlas.streaming.counters import DistinctPhotoCounts, TagCounts, WordCounts
from tagatlas.streaming.feeds import stream_text_files
from tagatlas.streaming.sessions import UploadSessions
from tests.comparison import assert_same_table, run_reference_query
from tests.frames import make_arrow_table, make_df, make_photo_line, rows, write_lines

UPLOAD_SCHEMA = "date_uploaded timestamp_ntz, country string, tag string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to the source directory, restarts the job and returns its result rows."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def run_batch(job, schema, records):
        pq.write_table(
            make_arrow_table(schema, records),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return rows(
            job.catch_up(spark.readStream.schema(schema).parquet(str(source_dir)))
        )

    return run_batch


@pytest.fixture
def folders_read(monkeypatch):
    """Record the (table, bucket) of every file that micro-batches read through ``KeyedTable.read_around``."""
    original_read_around = KeyedTable.read_around
    buckets_read = set()

    def spy_read_around(table, keys):
        df = original_read_around(table, keys)
        buckets_read.update(
            (path.split("/")[-5], path.split("/")[-2]) for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(KeyedTable, "read_around", spy_read_around)
    return buckets_read


def test_multi_file_table_is_replayed_in_micro_batches_without_copying(
    spark, odd_dir, tmp_path
):
    load_table(spark, odd_dir, "corpus_lines").repartition(5).write.parquet(
        table_path(str(tmp_path), "corpus_lines")
    )
    counts = streaming.stream_word_count(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_table(counts.toArrow(), run_reference_query("word_count", odd_dir))
    assert WordCounts(spark, str(tmp_path / "job")).table.next_number() == 3
    assert sorted(path.name for path in (tmp_path / "job").iterdir()) == [
        "checkpoint",
        "table",
    ]


def test_word_and_blank_line_counts_accumulate_across_compactions(spark, tmp_path):
    job = WordCounts(spark, str(tmp_path / "job"))
    job.table.max_changes = 2
    for num_files in (1, 2, 3, 4):
        write_lines(tmp_path / "inbox" / f"{num_files}.txt", ["a b a", "", " "])
        counts = job.catch_up(stream_text_files(spark, str(tmp_path / "inbox"), 1))
        assert (rows(counts), job.empty_lines()) == (
            [("a", 2 * num_files), ("b", num_files)],
            2 * num_files,
        )


def test_table_out_of_sync_with_checkpoint_is_rejected(spark, tmp_path, deliver):
    job = WordCounts(spark, str(tmp_path / "job"))
    for _ in range(2):
        job.table.update(make_df(spark, job.schema, [("foreign", 1)]))
    with pytest.raises(StreamingQueryException, match="checkpoint is at batch 0"):
        deliver(job, "line string", [("a",)])


def test_running_stream_skips_malformed_lines_and_ingests_files_with_old_mtime(
    spark, boxes, tmp_path
):
    source_dir = tmp_path / "inbox"
    job = TagCounts(spark, str(tmp_path / "job"))
    # Synthetic input: this file contains no valid records.
    write_lines(
        source_dir / "junk.tsv",
        ["", "\x00\x01", make_photo_line(user_tags="%", longitude="east", latitude=1)],
    )
    query = job.start(
        extract_located_tags(stream_text_files(spark, str(source_dir), 1), boxes),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert rows(job.result()) == []
        write_lines(
            tmp_path / "good.tsv",
            [make_photo_line(user_tags="Sun", longitude=1, latitude=1)],
        )
        os.utime(tmp_path / "good.tsv", (1e9, 1e9))
        (source_dir / "good.tsv").hardlink_to(tmp_path / "good.tsv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [("ZZ", "sun", 1)]


def test_negative_correction_promotes_runner_up_to_leaderboard(
    spark, tmp_path, deliver
):
    job = TopTagLeaderboard(spark, str(tmp_path / "job"), k=1)
    schema = "country string, tag string, cnt bigint"
    assert deliver(job, schema, [("A", "x", 5), ("A", "y", 3), ("B", "z", 0)]) == [
        ("A", 1, "x", 5),
        ("B", 1, "z", 0),
    ]
    assert deliver(job, schema, [("A", "x", -4)]) == [
        ("A", 1, "y", 3),
        ("B", 1, "z", 0),
    ]


def test_late_rows_update_only_their_windows(spark, tmp_path, deliver):
    job = TrendingLeaderboard(spark, str(tmp_path / "job"), k=1)
    schema = "date_uploaded timestamp_ntz, country string, tag string"
    monday = datetime.datetime(1969, 7, 21)
    deliver(
        job,
        schema,
        [(monday, "A", "moon"), (datetime.datetime(2019, 1, 1), "A", "new")],
    )
    leaderboard = deliver(
        job, schema, [(monday - datetime.timedelta(microseconds=1), "A", "eagle")] * 2
    )
    assert [(str(start), tag) for start, _, _, tag, _ in leaderboard[:5]] == [
        ("1969-06-23", "eagle"),
        ("1969-06-30", "eagle"),
        ("1969-07-07", "eagle"),
        ("1969-07-14", "eagle"),
        ("1969-07-21", "moon"),
    ]


def test_windows_match_full_recompute_with_late_duplicate_and_null_rows(
    spark, tmp_path, deliver
):
    job = TrendingLeaderboard(spark, str(tmp_path / "job"), k=2)
    schema = UPLOAD_SCHEMA
    rng = random.Random(1)
    counts = defaultdict(Counter)
    days = [
        None,
        *(
            datetime.datetime(2019, 1, 1) + datetime.timedelta(days=11 * n)
            for n in range(20)
        ),
    ]
    for batch_size in (150, 0, 3, 150):
        uploads = [
            (rng.choice(days), rng.choice("AB"), rng.choice([None, *"abcd"]))
            for _ in range(batch_size)
        ]
        for day, country, tag in uploads:
            for days_back in (0, 7, 14, 21) if day else ():
                counts[
                    day.date() - datetime.timedelta(days=day.weekday() + days_back),
                    country,
                ][tag] += 1
        assert deliver(job, schema, uploads) == [
            (*group_key, rank, tag, tag_counts[tag])
            for group_key, tag_counts in sorted(counts.items())
            for rank, tag in enumerate(
                sorted(
                    tag_counts, key=lambda tag: (-tag_counts[tag], tag is None, tag)
                )[:2],
                1,
            )
        ]


def test_window_top_k_is_applied_before_shuffle_and_result_needs_no_shuffle(
    spark, tmp_path, deliver, monkeypatch
):
    original_update, plans = KeyedTable.update, []

    def spy_update(table, leaderboard_df, **kwargs):
        plans.append(leaderboard_df._jdf.queryExecution().executedPlan().toString())
        original_update(table, leaderboard_df, **kwargs)

    monkeypatch.setattr(KeyedTable, "update", spy_update)
    job = TrendingLeaderboard(spark, str(tmp_path / "job"))
    for tag in "xy":
        deliver(job, UPLOAD_SCHEMA, [(datetime.datetime(2019, 1, 1), "A", tag)])
    assert re.findall(r"Exchange \w+\((\w+)", plans[-1]) == [
        "key_bucket",
        "window_start",
    ]
    assert re.search(
        r"Exchange hashpartitioning\(window_start.*\n.*WindowGroupLimit .* Partial",
        plans[-1],
    )
    assert (
        "Exchange" not in job.result()._jdf.queryExecution().executedPlan().toString()
    )


def test_redelivered_photo_adds_only_new_tags(spark, tmp_path, deliver):
    job = DistinctPhotoCounts(spark, str(tmp_path / "job"))
    schema = "photo_id bigint, country string, tag string"
    assert deliver(job, schema, [(1, "A", "x"), (1, "A", "x"), (2, "A", "x")]) == [
        ("A", "x", 2)
    ]
    assert deliver(job, schema, [(1, "A", "x"), (1, "A", "y")]) == [
        ("A", "x", 2),
        ("A", "y", 1),
    ]


def test_null_and_empty_keys_are_deduplicated_across_batches(spark, tmp_path, deliver):
    job = DistinctPhotoCounts(spark, str(tmp_path / "job"))
    schema = "photo_id bigint, country string, tag string"
    records = [
        (None, "A", "x"),
        (0, "A", "x"),
        (1, "A", None),
        (1, "A", ""),
        (1, None, "x"),
        (1, "", "Ax"),
    ]
    records += [
        (2**63 - 1, "A", "\u00e9"),
        (2**63 - 2, "A", "\u00e9"),
        (1, "A", "e\u0301"),
    ]
    counts = [
        (None, "x", 1),
        ("", "Ax", 1),
        ("A", None, 1),
        ("A", "", 1),
        ("A", "e\u0301", 1),
        ("A", "x", 2),
    ]
    for num_copies in (2, 0, 1):
        assert deliver(job, schema, records * num_copies) == [
            *counts,
            ("A", "\u00e9", 2),
        ]


def test_hot_keys_are_partially_deduplicated_before_single_shuffle(spark, tmp_path):
    duplicates_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id % 2 AS photo_id", "'A' AS country", "'x' AS tag"
    )
    duplicates_df.write.parquet(str(tmp_path / "feed"))
    job = DistinctPhotoCounts(spark, str(tmp_path / "job"))
    query = job.start(
        spark.readStream.schema(duplicates_df.schema).parquet(str(tmp_path / "feed"))
    )
    query.awaitTermination()
    assert rows(job.result()) == [("A", "x", 2)]
    state_operators = query.recentProgress[0].stateOperators
    assert [operator.operatorName for operator in state_operators] == [
        "stateStoreSave",
        "dedupe",
    ]
    assert 0 < state_operators[1].customMetrics["numDroppedDuplicateRows"] < 50


def test_late_upload_merges_two_sessions(spark, tmp_path, deliver):
    job = UploadSessions(spark, str(tmp_path / "job"))
    schema = "user_nsid string, date_uploaded timestamp_ntz, user_tags string"

    def at_minute(minutes):
        return datetime.datetime(2019, 1, 1) + datetime.timedelta(minutes=minutes)

    assert deliver(
        job,
        schema,
        [
            ("u", at_minute(0), "a,b"),
            ("u", at_minute(30), None),
            ("u", at_minute(90), "a"),
        ],
    ) == [
        ("u", at_minute(0), at_minute(30), 2, 2),
        ("u", at_minute(90), at_minute(90), 1, 1),
    ]
    assert deliver(
        job,
        schema,
        [
            ("u", at_minute(60), "c"),
            ("u", at_minute(-30), ""),
            ("u", at_minute(120.001), ""),
            ("u", None, "a"),
        ],
    ) == [
        ("u", at_minute(-30), at_minute(90), 5, 4),
        ("u", at_minute(120.001), at_minute(120.001), 1, 0),
    ]


def test_stream_matches_batch_job_on_nested_directories(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "a.txt", ["top"])
    write_lines(tmp_path / "inbox" / "sub" / "day=1" / "b.txt", ["deep top"])
    stream_counts = WordCounts(spark, str(tmp_path / "job")).catch_up(
        stream_text_files(spark, str(tmp_path / "inbox"), 9)
    )
    batch_result = run_word_count(
        spark, [str(tmp_path / "inbox")], str(tmp_path / "out")
    )
    assert rows(stream_counts) == rows(batch_result.counts) == [("deep", 1), ("top", 2)]


def test_leaderboard_reads_totals_only_where_top_tag_count_decreased(
    spark, tmp_path, deliver, folders_read
):
    job = TopTagLeaderboard(spark, str(tmp_path / "job"), k=1)
    schema = "country string, tag string, cnt bigint"
    deliver(
        job,
        schema,
        [
            (f"C{country:02}", f"t{tag}", tag)
            for country in range(60)
            for tag in range(50)
        ],
    )
    assert deliver(job, schema, [("C00", "t3", 100), ("C00", "t48", -9)])[0] == (
        "C00",
        1,
        "t3",
        103,
    )
    assert [table for table, _ in folders_read] == ["table"]
    assert deliver(job, schema, [("C00", "t3", -99)])[0] == ("C00", 1, "t49", 49)
    assert sorted(table for table, _ in folders_read) == ["table", "totals"]


@pytest.mark.parametrize("job_type", [TrendingLeaderboard, UploadSessions])
def test_single_upload_batch_reads_one_bucket(
    spark, tmp_path, deliver, folders_read, job_type
):
    job = job_type(spark, str(tmp_path / "job"))
    schema = "date_uploaded timestamp_ntz, user_nsid string, country string, tag string, user_tags string"
    uploads = [
        (datetime.datetime(1970 + year, 2, 20), f"u{year}", "A", "x", "x")
        for year in range(20)
    ]
    deliver(job, schema, uploads)
    deliver(job, schema, uploads[:1])
    assert len(folders_read) == 1 < len(job.result().inputFiles()) / 5
