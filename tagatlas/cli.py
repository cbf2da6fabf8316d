"""Command-line interface. Exit codes: 0 on success, 1 on failure, 2 for missing or unknown arguments."""

import argparse
import datetime
import inspect
import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagatlas.catalog import QUERIES
from tagatlas.functions.fields import INTEGER_PATTERN
from tagatlas.plans.inputs import extract_located_tags
from tagatlas.plans.jobs.tag_jobs import (
    run_rank_count_folders,
    run_tag_count,
    run_top_k_from_counts,
    run_top_tags_exact,
    run_top_tags_pruned,
)
from tagatlas.plans.jobs.word_job import run_word_count
from tagatlas.session import build_session
from tagatlas.sinks.tables import write_table
from tagatlas.sinks.text import WORD_COUNT_PARTS
from tagatlas.sources.boxes import load_regions, build_maidenhead_boxes
from tagatlas.sources.lines import read_lines_with_path_index
from tagatlas.storage.files import exists, qualify_path, require_absent
from tagatlas.streaming.counters import TagCounts, WordCounts
from tagatlas.streaming.feeds import stream_text_files

logger = logging.getLogger("tagatlas")

BOXES_CONFIG_KEY = "spark.tagatlas.boxes"
DEFAULT_BOX_FILENAMES = ("country_boxes.parquet", "boxes.csv")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return exc.code
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(f"tagatlas {args.command}"), args)
    except (FileExistsError, ValueError) as exc:
        logger.error("%s", exc)
        return 1
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count words and blank lines."""
    result = run_word_count(
        spark,
        args.inputs,
        args.output,
        WORD_COUNT_PARTS if args.parts is None else args.parts,
    )
    print(f"empty_lines={result.empty_lines}")


def _run_tag_count_by_country(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the tags of a raw photo dump per country."""
    run_tag_count(spark, args.input, args.output, _resolve_boxes(spark, args))


def _run_top_k_from_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the top K lines per country from stored counts."""
    run_top_k_from_counts(spark, args.input, args.output, _parse_k(args))


def _run_top_tags_by_country(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a list of the top K tags per country, pruning candidates per input file."""
    run_top_tags_pruned(
        spark,
        args.input,
        args.output,
        k=_parse_k(args),
        boxes=_resolve_boxes(spark, args),
    )


def _run_top_tags_exact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tag counts of a raw photo dump to a folder, then write the exact top K per country."""
    run_top_tags_exact(
        spark,
        args.input,
        args.counts,
        args.output,
        k=_parse_k(args),
        boxes=_resolve_boxes(spark, args),
    )


def _run_rank_count_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the counts folders of multiple runs and write the all-time top K per country."""
    run_rank_count_folders(spark, args.folders, args.output, _parse_k(args))


def _run_read_input_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lines of each input path to Parquet, with the path index and source file."""
    require_absent(spark, args.output)
    write_table(read_lines_with_path_index(spark, args.inputs), args.output)


def _run_watch_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update stored word counts as text files arrive in a folder."""
    lines = stream_text_files(spark, args.inbox, args.batch_files)
    WordCounts(spark, args.folder).start(lines, args.interval).awaitTermination()


def _run_watch_tags(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update stored tag counts per country as raw photo files arrive in a folder."""
    occurrences = extract_located_tags(
        stream_text_files(spark, args.inbox, args.batch_files),
        _resolve_boxes(spark, args),
    )
    TagCounts(spark, args.folder).start(occurrences, args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over the tables in a data folder and write the result as Parquet."""
    query = QUERIES[args.name]
    cli_options = {
        "output": args.store,
        "month": args.month,
        "parts": args.parts,
        "blocks": args.blocks,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{args.name} takes no {' and no '.join(sorted(unsupported))} of its own"
        )
    require_absent(spark, args.output)
    write_table(query(spark, args.data_dir, **options), args.output)


def _parse_k(args: argparse.Namespace) -> int:
    if not re.fullmatch(INTEGER_PATTERN, args.k):
        raise ValueError(f"K must be an integer, not {args.k!r}")
    return int(args.k)


def _resolve_boxes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the configured box table, falling back to one next to the input, then the built-in grid. Log the choice."""
    parent = qualify_path(
        spark, args.input if "input" in args else args.inbox
    ).rpartition("/")[0]
    sibling_paths = (
        f"{parent}/{name}"
        for name in DEFAULT_BOX_FILENAMES
        if exists(spark, f"{parent}/{name}")
    )
    if (
        path := args.boxes
        or spark.conf.get(BOXES_CONFIG_KEY, None)
        or next(sibling_paths, None)
    ):
        logger.info("Using the box table %s", path)
        return load_regions(spark, path)
    logger.warning(
        "Using the built-in box table: codes are Maidenhead grid fields, not countries. See --boxes."
    )
    return build_maidenhead_boxes(spark)


_ARGUMENTS = {
    "input": {"help": "text file, folder or glob pattern, or a .parquet line table"},
    "inputs": {
        "help": "text files, folders or glob patterns, or .parquet line tables",
        "nargs": "+",
    },
    "counts": {
        "help": "folder for the counts; complete ones of the same input are reused"
    },
    "folders": {
        "help": "finished counts folders, of either counting job",
        "nargs": "+",
    },
    "output": {"help": "folder to create"},
    "k": {"help": "how many tags to keep per country; 0 or less means 10"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "name",
    },
    "data_dir": {"help": "folder that holds the tables"},
    "inbox": {"help": "folder that finished text files are moved into"},
    "folder": {
        "help": "folder for the stream's table and checkpoint; a second run resumes from it"
    },
    "--interval": {
        "help": "look for files this often, such as '1 minute'; default: catch up once and exit"
    },
    "--batch-files": {
        "help": "files per batch; default: %(default)s",
        "type": int,
        "default": 1000,
    },
    "--boxes": {
        "help": f"box table, CSV or .parquet; default: the setting {BOXES_CONFIG_KEY},"
        f" else {' or '.join(DEFAULT_BOX_FILENAMES)} beside the input, else the Maidenhead grid"
    },
    "--parts": {
        "help": f"number of word count files; default: {WORD_COUNT_PARTS}",
        "type": int,
    },
    "--blocks": {"help": "number of blocks into which a tag model is cut", "type": int},
    "--store": {
        "help": "folder for what the query keeps: tables, models, quarantines or checkpoints"
    },
    "--month": {
        "help": "a date in the one month to rank again in a history",
        "type": datetime.date.fromisoformat,
    },
}
_COMMANDS = {
    "word-count": (_run_word_count, ["inputs", "output", "--parts"]),
    "tag-count-by-country": (_run_tag_count_by_country, ["input", "output", "--boxes"]),
    "top-k-from-counts": (_run_top_k_from_counts, ["input", "output", "k"]),
    "top-tags-by-country": (
        _run_top_tags_by_country,
        ["input", "output", "k", "--boxes"],
    ),
    "top-tags-exact": (
        _run_top_tags_exact,
        ["input", "counts", "output", "k", "--boxes"],
    ),
    "rank-count-folders": (_run_rank_count_folders, ["folders", "output", "k"]),
    "read-input-paths": (_run_read_input_paths, ["inputs", "output"]),
    "watch-words": (
        _run_watch_words,
        ["inbox", "folder", "--interval", "--batch-files"],
    ),
    "watch-tags": (
        _run_watch_tags,
        ["inbox", "folder", "--interval", "--batch-files", "--boxes"],
    ),
    "query": (
        _run_query,
        ["name", "data_dir", "output", "--store", "--month", "--parts", "--blocks"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagatlas", description="Word counts and geographic tag analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
