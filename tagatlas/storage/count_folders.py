"""Output directories of counting jobs, containing either text count lines or a count table.

Text output written by this library includes hidden sidecar metadata. It identifies the source dump and
stores exact copies of the few rows that line break escaping makes ambiguous in the text format.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, lit, regexp_extract, xxhash64

from tagatlas.sinks.text import write_tag_counts
from tagatlas.sources.counts import read_tag_counts
from tagatlas.sources.lines import read_lines
from tagatlas.sources.tables import TAG_COUNT_SCHEMA, is_table
from tagatlas.storage import files
from tagatlas.storage.count_table import open_count_table

# Both the directory and its entries are hidden, so text scans skip them even if a glob matches the directory.
_METADATA_DIR = "_notes"
_SOURCE = f"{_METADATA_DIR}/_source"
_EXACT_ROWS = f"{_METADATA_DIR}/_exact"
# Entries that indicate a job has started writing to a directory.
_JOB_OUTPUT_MARKERS = {_METADATA_DIR, "_temporary", files.SUCCESS_MARKER}
_LINE_BREAK = r"[\n\r]|%0[AD]"


def build_source_id(dump_path: str, boxes: DataFrame) -> str:
    """Build the source ID for a set of counts from the dump path and a hash of the bounding boxes."""
    digest = (
        boxes.coalesce(1)
        .agg(F.hex(bit_xor(xxhash64(*sorted(boxes.columns)))))
        .first()[0]
    )
    return f"{files.qualify_path(boxes.sparkSession, dump_path)} with boxes {digest}"


def write_count_lines(counts: DataFrame, folder: str, source_id: str) -> None:
    """Write counts as text to a new directory. Metadata is written first, so completed output always has it."""
    spark = counts.sparkSession
    files.require_absent(spark, folder)
    counts.filter(_may_contain_line_break()).write.parquet(f"{folder}/{_EXACT_ROWS}")
    files.write_text_atomically(spark, f"{folder}/{_SOURCE}", source_id)
    write_tag_counts(counts, folder, mode="append")
    files.mark_complete(spark, folder)


def read_source_ids(spark: SparkSession, folder: str) -> list[str] | None:
    """Return up to two source IDs recorded in a counts directory, or None if it contains no counts."""
    if files.exists(spark, f"{folder}/{_SOURCE}"):
        return [files.read_text(spark, f"{folder}/{_SOURCE}")]
    table = open_count_table(spark, folder)
    return (
        [source_id for (source_id,) in table.sources().take(2)]
        if table.next_number()
        else None
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``country``, ``tag`` and ``cnt`` from completed job output or from count lines of any origin."""
    if not is_table(path) and files.is_folder(spark, path):
        if (
            _JOB_OUTPUT_MARKERS.intersection(files.names_in(spark, path))
            or open_count_table(spark, path).next_number()
        ):
            return read_count_folders(spark, [path]).drop("folder")
    return _read_count_lines(spark, [path]).drop("file_name")


def read_count_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read ``country``, ``tag``, ``cnt`` and the source ``folder`` from completed text or table directories.

    Duplicate directories are read once. A missing or incomplete one raises ``ValueError``. Text
    directories share scans, so the query plan does not grow with their number.
    """
    if not folders:
        raise ValueError("At least one counts folder is needed.")
    dfs, text_folders = [], defaultdict(list)
    for folder in sorted({files.qualify_path(spark, folder) for folder in folders}):
        if files.is_complete(spark, folder) and not is_table(folder):
            depth = folder.partition("://")[2].count("/")
            text_folders[
                depth, files.exists(spark, f"{folder}/{_METADATA_DIR}")
            ].append(folder)
        elif (table := open_count_table(spark, folder)).next_number():
            dfs.append(table.read().withColumn("folder", lit(folder)))
        else:
            raise ValueError(f"{folder} is not a finished folder of counts")
    for (depth, has_metadata), folder_group in text_folders.items():
        counts = _read_count_lines(spark, folder_group)
        if has_metadata:
            exact_rows = spark.read.schema(TAG_COUNT_SCHEMA).parquet(
                *(f"{folder}/{_EXACT_ROWS}" for folder in folder_group)
            )
            exact_rows = exact_rows.withColumn("file_name", col("_metadata.file_path"))
            counts = counts.filter(~_may_contain_line_break()).unionByName(exact_rows)
        folder = regexp_extract(
            "file_name", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}", 0
        )
        dfs.append(counts.select("country", "tag", "cnt", folder.alias("folder")))
    return reduce(DataFrame.unionByName, dfs)


def _read_count_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines = read_lines(spark, paths)
    if not any(map(is_table, paths)) and (
        unexpected_file := next(filter(is_table, lines.inputFiles()), None)
    ):
        raise ValueError(
            f"{unexpected_file} belongs neither to count lines nor to a finished table of counts"
        )
    return read_tag_counts(lines)


def _may_contain_line_break() -> Column:
    return concat_ws(":", "country", "tag").rlike(_LINE_BREAK)
