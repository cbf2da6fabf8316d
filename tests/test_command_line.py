"""End-to-end tests for the CLI jobs that read and write text. The malformed lines are synthetic test data."""

import subprocess
import sys
from pathlib import Path

import pytest

import tagatlas
from tagatlas.cli import BOXES_CONFIG_KEY, main
from tagatlas.plans.jobs.tag_jobs import run_rank_count_folders
from tagatlas.session import session_settings
from tagatlas.sinks.text import write_boxes
from tagatlas.streaming.counters import TagCounts, WordCounts
from tests.frames import (
    read_output_lines,
    read_output_parts,
    make_photo_line,
    rows,
    write_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
EXACT_TOP_TWO = ["BB\tsea:2", "BB\ta:b:c:1", "ZZ\tsun:3", "ZZ\t :1"]


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def boxes_csv(boxes, tmp_path_factory):
    path = tmp_path_factory.mktemp("boxes") / "csv"
    write_boxes(boxes, str(path))
    return path


@pytest.fixture
def dump(tmp_path):
    first_lines = [
        make_photo_line(user_tags="Sun,sun,line%0Afeed", longitude=1, latitude=1),
        "",
        "too\tshort",
    ]
    second_lines = [
        make_photo_line(user_tags="sun,%2B", longitude=" 8d", latitude=5),
        make_photo_line(user_tags="sea,SEA,a%3Ab%09c", longitude=9, latitude=5),
        make_photo_line(user_tags="lost,100%", longitude=9, latitude=5),
        make_photo_line(user_tags="adrift", longitude=99, latitude=5),
    ]
    write_lines(tmp_path / "dump" / "first.tsv", first_lines)
    write_lines(tmp_path / "dump" / "second.tsv", second_lines)
    return tmp_path / "dump"


def test_word_count_writes_three_sorted_files_and_reports_blank_lines(tmp_path, capsys):
    vocabulary = [f"w{n}" for n in range(40)]
    first_file = write_lines(
        tmp_path / "one" / "a.txt", [" ".join(vocabulary), "", " \t"]
    )
    write_lines(tmp_path / "two" / "b.txt", vocabulary)
    assert run("word-count", first_file, tmp_path / "two", tmp_path / "out") == 0
    assert "empty_lines=2" in capsys.readouterr().out
    parts = read_output_parts(tmp_path / "out")
    assert len(parts) == 3
    assert all(part == sorted(part) for part in parts)
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(
        f"{word}\t2" for word in vocabulary
    )


def test_counts_are_written_sorted_and_can_be_ranked(dump, boxes_csv, tmp_path):
    assert (
        run("tag-count-by-country", dump, tmp_path / "counts", "--boxes", boxes_csv)
        == 0
    )
    expected_counts = [
        "BB:a:b\tc\t1",
        "BB:sea\t2",
        "ZZ: \t1",
        "ZZ:line%0Afeed\t1",
        "ZZ:sun\t3",
    ]
    assert read_output_lines(tmp_path / "counts") == expected_counts
    assert run("top-k-from-counts", tmp_path / "counts", tmp_path / "top", 2) == 0
    assert read_output_lines(tmp_path / "top") == EXACT_TOP_TWO


def test_top_tags_uses_session_boxes_and_defaults_negative_k_to_ten(
    spark, dump, boxes_csv, tmp_path
):
    with session_settings(spark, {BOXES_CONFIG_KEY: str(boxes_csv)}):
        assert run("top-tags-by-country", dump, tmp_path / "out", -1) == 0
    assert read_output_lines(tmp_path / "out") == [
        "BB\tsea:2, a:b\tc:1",
        "ZZ\tsun:3,  :1, line%0Afeed:1",
    ]


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_exact_ranking_reuses_only_complete_counts(dump, boxes_csv, tmp_path):
    def run_ranking(output_name, k):
        return run(
            "top-tags-exact",
            dump,
            tmp_path / "counts",
            tmp_path / output_name,
            k,
            "--boxes",
            boxes_csv,
        )

    assert run_ranking("top1", 1) == 0
    assert read_output_lines(tmp_path / "top1") == ["BB\tsea:2", "ZZ\tsun:3"]
    moved_dump = dump.rename(tmp_path / "away")
    assert run_ranking("top2", 2) == 0
    assert read_output_lines(tmp_path / "top2") == EXACT_TOP_TWO

    (version_file,) = (tmp_path / "counts" / "versions").iterdir()
    version_file.unlink()
    assert run_ranking("top3", 2) == 1
    assert run("top-k-from-counts", tmp_path / "counts", tmp_path / "top3", 2) == 1
    moved_dump.rename(dump)
    assert run_ranking("top3", 2) == 0
    assert read_output_lines(tmp_path / "top3") == EXACT_TOP_TWO


def test_stored_counts_work_with_both_ranking_jobs_but_not_different_input(
    dump, boxes_csv, tmp_path
):
    counts_dir = tmp_path / "counts"
    assert (
        run(
            "top-tags-exact",
            dump,
            counts_dir,
            tmp_path / "first",
            2,
            "--boxes",
            boxes_csv,
        )
        == 0
    )
    before = read_folder_contents(counts_dir)
    assert (
        run(
            "top-tags-exact",
            EXAMPLES_DIR / "dump",
            counts_dir,
            tmp_path / "out",
            2,
            "--boxes",
            boxes_csv,
        )
        == 1
    )
    assert (
        run(
            "top-tags-exact",
            dump,
            counts_dir,
            tmp_path / "out",
            2,
            "--boxes",
            EXAMPLES_DIR / "boxes.csv",
        )
        == 1
    )
    assert run("top-k-from-counts", counts_dir, tmp_path / "out", 2) == 0
    assert (read_output_lines(tmp_path / "out"), read_folder_contents(counts_dir)) == (
        EXACT_TOP_TWO,
        before,
    )


def test_text_counts_are_reused_only_for_matching_input(dump, boxes_csv, tmp_path):
    counts_dir = tmp_path / "counts"
    output_dir = tmp_path / "out"
    assert run("tag-count-by-country", dump, counts_dir, "--boxes", boxes_csv) == 0
    unrelated_dir = write_complete_folder(tmp_path / "foreign", ["ZZ:sun\t1"])
    before = read_folder_contents(tmp_path)
    assert (
        run(
            "top-tags-exact",
            EXAMPLES_DIR / "dump",
            counts_dir,
            output_dir,
            2,
            "--boxes",
            boxes_csv,
        )
        == 1
    )
    assert (
        run(
            "top-tags-exact",
            dump,
            counts_dir,
            output_dir,
            2,
            "--boxes",
            EXAMPLES_DIR / "boxes.csv",
        )
        == 1
    )
    assert (
        run("top-tags-exact", dump, unrelated_dir, output_dir, 2, "--boxes", boxes_csv)
        == 1
    )
    assert read_folder_contents(tmp_path) == before
    assert (
        run("top-tags-exact", dump, counts_dir, output_dir, 2, "--boxes", boxes_csv)
        == 0
    )
    assert (read_output_lines(output_dir), read_folder_contents(tmp_path)) == (
        EXACT_TOP_TWO,
        before | read_folder_contents(output_dir),
    )
    assert run("top-k-from-counts", counts_dir / "*", tmp_path / "by-pattern", 2) == 0
    assert read_output_lines(tmp_path / "by-pattern") == EXACT_TOP_TWO


def write_complete_folder(folder, *parts):
    for part_index, lines in enumerate(parts):
        write_lines(folder / f"part-{part_index}", lines)
    write_lines(folder / "_SUCCESS", [])
    return folder


def test_rank_count_folders_sums_mixed_formats_and_preserves_newlines(
    spark, dump, boxes_csv, tmp_path
):
    write_lines(
        dump / "third.tsv",
        [make_photo_line(user_tags="line%25250%2541feed", longitude=1, latitude=1)],
    )
    assert (
        run("tag-count-by-country", dump, tmp_path / "text", "--boxes", boxes_csv) == 0
    )
    assert (
        run(
            "top-tags-exact",
            dump,
            tmp_path / "table",
            tmp_path / "top",
            1,
            "--boxes",
            boxes_csv,
        )
        == 0
    )
    old_run_1 = write_complete_folder(
        tmp_path / "old runs" / "1",
        ["ZZ:sun\t1", "ZZ:\t99", "junk"],
        ["ZZ:sun\t1", "BB:sea\t-9"],
    )
    old_run_2 = write_complete_folder(
        tmp_path / "old runs" / "2", ["ZZ:sun\t2", *[f"q:big\t{2**63 - 1}"] * 2]
    )
    folders = [
        tmp_path / "text",
        tmp_path / "table",
        old_run_1,
        old_run_2,
        f"{old_run_1}/",
    ]
    assert rows(
        run_rank_count_folders(spark, list(map(str, folders)), str(tmp_path / "all"), 0)
    ) == [
        ("BB", 1, "a:b\tc", 2, 2),
        ("BB", 2, "sea", -5, 3),
        ("ZZ", 1, "sun", 10, 4),
        ("ZZ", 2, " ", 2, 2),
        ("ZZ", 3, "line\nfeed", 2, 2),
        ("ZZ", 4, "line%0Afeed", 2, 2),
        ("q", 1, "big", 2**63 - 1, 1),
    ]
    assert run("rank-count-folders", *folders, tmp_path / "best", 1) == 0
    assert read_output_lines(tmp_path / "best") == [
        "BB\ta:b:c:2",
        "ZZ\tsun:10",
        f"q\tbig:{2**63 - 1}",
    ]


def test_incomplete_and_unreadable_counts_are_rejected(
    spark, dump, boxes_csv, tmp_path
):
    valid_dir = write_complete_folder(tmp_path / "good", ["ZZ:sun\t1"])
    incomplete_dir = tmp_path / "stopped"
    output_dir = tmp_path / "out"
    assert run("tag-count-by-country", dump, incomplete_dir, "--boxes", boxes_csv) == 0
    (incomplete_dir / "_SUCCESS").unlink()
    spark.range(1).write.parquet(str(tmp_path / "other"))
    before = read_folder_contents(tmp_path)
    for name in ("stopped", "other", "missing"):
        assert run("rank-count-folders", valid_dir, tmp_path / name, output_dir, 3) == 1
    assert run("top-k-from-counts", incomplete_dir, output_dir, 3) == 1
    assert (
        run("top-tags-exact", dump, incomplete_dir, output_dir, 3, "--boxes", boxes_csv)
        == 1
    )
    assert run("rank-count-folders", valid_dir, incomplete_dir, 3) == 1
    assert read_folder_contents(tmp_path) == before


def test_boxes_fall_back_to_sibling_csv_then_maidenhead_grid(dump, tmp_path, caplog):
    assert (
        run(
            "top-tags-exact",
            EXAMPLES_DIR / "dump",
            tmp_path / "counts",
            tmp_path / "beside",
            1,
        )
        == 0
    )
    assert read_output_lines(tmp_path / "beside") == [
        "AA\tharbour:3",
        "BB\tmarket:2",
        "CC\tglacier:1",
    ]
    assert "examples/boxes.csv" in caplog.text
    assert run("tag-count-by-country", dump, tmp_path / "grid") == 0
    assert {"JJ:sun\t3", "NJ:adrift\t1"} <= set(read_output_lines(tmp_path / "grid"))
    assert "Maidenhead" in caplog.text


def test_read_input_paths_labels_lines_with_path_number(spark, tmp_path):
    root = tmp_path / "in"
    for name in ("a/one.txt", "a/_metadata", "a/_k=v", "b/two.txt"):
        write_lines(root / name, [name])
    assert (
        run(
            "read-input-paths",
            root / "*",
            root / "a",
            root / "b" / "two.txt",
            root / "a",
            tmp_path / "out",
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out")).select("path_no", "line")
    assert rows(result_df) == [
        (1, "a/one.txt"),
        (1, "b/two.txt"),
        (2, "a/one.txt"),
        (3, "b/two.txt"),
        (4, "a/one.txt"),
    ]
    for unmatched_pattern in ("c", "c*"):
        assert (
            run(
                "read-input-paths",
                root / "a",
                root / unmatched_pattern,
                tmp_path / "none",
            )
            == 1
        )
    assert not (tmp_path / "none").exists()


def test_top_tags_on_example_input(tmp_path):
    assert (
        run(
            "top-tags-by-country",
            EXAMPLES_DIR / "dump",
            tmp_path / "out",
            1,
            "--boxes",
            EXAMPLES_DIR / "boxes.csv",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == [
        "AA\tharbour:3",
        "BB\tmarket:2",
        "CC\tglacier:1",
    ]


def test_existing_output_folder_is_not_overwritten(dump, boxes_csv, tmp_path):
    existing_dir = tmp_path / "taken"
    write_lines(existing_dir / "keep.txt", ["mine"])
    assert run("word-count", dump, existing_dir) == 1
    assert run("tag-count-by-country", dump, existing_dir, "--boxes", boxes_csv) == 1
    assert run("top-k-from-counts", dump, existing_dir, 3) == 1
    assert run("top-tags-by-country", dump, existing_dir, 3, "--boxes", boxes_csv) == 1
    assert (
        run(
            "top-tags-exact",
            dump,
            tmp_path / "counts",
            existing_dir,
            3,
            "--boxes",
            boxes_csv,
        )
        == 1
    )
    assert [(path.name, path.read_text()) for path in existing_dir.iterdir()] == [
        ("keep.txt", "mine\n")
    ]


def test_failed_run_leaves_no_output(tmp_path):
    corrupt_file = write_lines(tmp_path / "in" / "not-really.gz", ["plain text"])
    assert run("word-count", corrupt_file, tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("k", ["ten", "1.5", "1_0", ""])
def test_non_integer_k_is_rejected(dump, tmp_path, k):
    assert run("top-k-from-counts", dump, tmp_path / "out", k) == 1


@pytest.mark.parametrize(
    "command",
    [
        "word-count in",
        "tag-count-by-country in",
        "top-k-from-counts in out",
        "top-tags-by-country in out",
        "top-tags-exact in counts out",
    ],
)
def test_missing_arguments_exit_with_code_2(command):
    assert run(*command.split()) == 2


def test_module_entry_point_propagates_exit_code():
    root = Path(tagatlas.__file__).parent.parent
    result = subprocess.run(
        [sys.executable, "-m", "tagatlas"],
        cwd=root,
        capture_output=True,
        text=True,
        check=False,
    )
    assert result.returncode == 2
    assert "usage" in result.stderr


def test_watch_commands_process_existing_files_and_resume(
    spark, dump, boxes_csv, tmp_path
):
    assert run("watch-tags", dump, tmp_path / "tags", "--boxes", boxes_csv) == 0
    write_lines(
        dump / "third.tsv", [make_photo_line(user_tags="sun", longitude=1, latitude=1)]
    )
    assert run("watch-tags", dump, tmp_path / "tags", "--boxes", boxes_csv) == 0
    assert ("ZZ", "sun", 4) in rows(TagCounts(spark, str(tmp_path / "tags")).result())
    assert run("watch-words", dump, tmp_path / "words") == 0
    assert WordCounts(spark, str(tmp_path / "words")).empty_lines() == 1


def test_recomputing_single_month_writes_new_revision(odd_dir, tmp_path):
    command = ("query", "top_tags_by_month", odd_dir)
    assert run(*command, tmp_path / "all", "--store", tmp_path / "history") == 0
    assert (
        run(
            *command,
            tmp_path / "again",
            "--store",
            tmp_path / "history",
            "--month",
            "2016-01-15",
        )
        == 0
    )
    assert (
        tmp_path / "history" / "month_start=2016-01-01" / "revision=1" / "_SUCCESS"
    ).exists()


def test_query_command_runs_query_by_name(spark, small_dir, tmp_path):
    assert (
        run(
            "query",
            "read_tag_counts",
            small_dir,
            tmp_path / "result",
            "--store",
            tmp_path / "kept",
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()
    assert (tmp_path / "kept" / "quarantine" / "_SUCCESS").exists()
    assert (
        run(
            "query",
            "merge_counts",
            small_dir,
            tmp_path / "other",
            "--store",
            tmp_path / "unused",
        )
        == 1
    )
