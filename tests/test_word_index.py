"""Tests for the inverted index: shuffle behavior and output for large files, frequent words and edge-case lines."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tagatlas.plans.corpus import vocabulary
from tagatlas.session import session_settings
from tagatlas.sources.tables import LINE_SCHEMA
from tagatlas.storage.scratch import materialize
from tests.frames import make_df, rows, write_tables


def expected_word_index(lines):
    line_counts = Counter()
    postings = defaultdict(list)
    for _, file_name, line in sorted(lines):
        line_counts[file_name] += 1
        for word in line.split():
            postings[word, file_name].append(line_counts[file_name])
    n_files = Counter(word for word, _ in postings)
    return sorted(
        (*key, len(nums), len(set(nums)), nums[0], nums[-1], n_files[key[0]])
        for key, nums in postings.items()
    )


def get_word_shuffle_stats(df):
    """Execute the query and return (partitioning type, result row count) for each shuffle keyed on word."""
    n_rows = len(df.collect())
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return [
        (partitioning, n_rows)
        for partitioning in re.findall(r"Exchange (\w+)partitioning\(word#", plan)
    ]


def test_small_file_postings_are_shuffled_only_for_sorting(spark, monkeypatch):
    shuffle_stats = []

    def materialize_spy(df):
        shuffle_stats.extend(get_word_shuffle_stats(df))
        return materialize(df)

    monkeypatch.setattr(vocabulary, "materialize", materialize_spy)
    lines = spark.range(9000).selectExpr(
        "id AS line_id", "string(id DIV 3) AS file_name", "md5(string(id)) AS line"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert get_word_shuffle_stats(vocabulary.build_inverted_index(lines)) == [
            ("range", 9000)
        ]
    assert sum(n_rows for _, n_rows in shuffle_stats) < 900


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_skewed_word_is_split_across_partitions_with_correct_counts(
    spark, tmp_path, broadcast_bytes
):
    lines = [(3 * n, f"small/{n}", f"the w{n % 400} the") for n in range(1200)]
    lines += [
        (3 * n + 1, f"huge/{n % 2}", f"the w{n % 7}" if n % 5 else "")
        for n in range(1200)
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        vocabulary.word_index(
            spark, write_tables(tmp_path, corpus_lines=lines), str(tmp_path / "out")
        )
    parts = [
        pq.read_table(part).to_pylist()
        for part in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert [
        tuple(row.values()) for part in parts for row in part
    ] == expected_word_index(lines)
    assert max(map(len, parts)) < 600


def test_null_lines_and_ids_are_numbered_but_not_indexed_and_duplicate_ids_count_twice(
    spark,
):
    keyed_rows = [
        (1, "a", None),
        (2, "a", " "),
        (5, "a", "x y x"),
        (5, "a", "x y x"),
        (9, "a", "y"),
        (3, "", "x"),
    ]
    lines = make_df(spark, LINE_SCHEMA, [*keyed_rows, (None, "a", "x"), (4, None, "x")])
    assert rows(vocabulary.build_inverted_index(lines)) == [
        ("x", "", 1, 1, 1, 1, 2),
        ("x", "a", 4, 2, 4, 5, 2),
        ("y", "a", 3, 3, 4, 6, 1),
    ]
    assert rows(vocabulary.build_inverted_index(lines.filter("line_id < 3"))) == []
