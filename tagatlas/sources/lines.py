"""Line readers for text files, Parquet line tables and whole files stored as binary rows."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    size,
    split,
    substring,
)

from tagatlas.sources.tables import LINE_SCHEMA, is_table
from tagatlas.storage.files import qualify_path

GLOB_SYNTAX = re.compile(r"[*?\[{\\]")
LINE_END = r"\r\n|\n|\r"
LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"
# A file is hidden if its basename starts with an underscore or a dot.
HIDDEN_FILE = r"(?:\A|/)[_.][^/]*\z"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines under the given paths as ``file_name`` and ``line``.

    A path may be a text file, a directory (read recursively), or a glob pattern. A path ending in
    ``.parquet`` is a line table, which stores text files as one row per line. A file is read
    once for every path that matches it.
    """
    if not paths:
        raise ValueError("At least one input path is needed.")
    dfs = [
        spark.read.schema(LINE_SCHEMA).parquet(path).select("file_name", "line")
        for path in paths
        if is_table(path)
    ]
    for path_group in _group_non_overlapping_paths(
        spark, [path for path in paths if not is_table(path)]
    ):
        dfs.append(
            select_text_lines(spark.read.text(path_group, recursiveFileLookup=True))
        )
    return reduce(DataFrame.unionByName, dfs)


def read_lines_with_path_index(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, adding ``path_no``, the 1-based index of each line's input path.

    A path listed multiple times is scanned once. A path that matches nothing is an error.
    """
    if not paths:
        raise ValueError("At least one input path is needed.")
    indices_by_path = defaultdict(list)
    for path_no, path in enumerate(paths, 1):
        indices_by_path[path].append(path_no)
    dfs = (
        read_lines(spark, [path]).select(
            explode(lit(indices)).alias("path_no"), "file_name", "line"
        )
        for path, indices in indices_by_path.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name matches literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)


def _group_non_overlapping_paths(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Batch paths into a few non-overlapping scans, since a single scan deduplicates files matched twice.

    Paths are grouped by how many other paths contain them. Each glob pattern gets its own scan.
    """
    glob_groups = [[path] for path in paths if GLOB_SYNTAX.search(path)]
    literal_paths = sorted(
        (qualify_path(spark, path), path)
        for path in paths
        if not GLOB_SYNTAX.search(path)
    )
    groups, path_counts = defaultdict(list), Counter()
    for qualified_path, path in literal_paths:
        posix_path = PurePosixPath(qualified_path)
        groups[
            sum(path_counts[ancestor] for ancestor in (posix_path, *posix_path.parents))
        ].append(path)
        path_counts[posix_path] += 1
    return [*groups.values(), *glob_groups]


def select_text_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text scan, replacing invalid UTF-8 with U+FFFD."""
    # Spark's own filter misses some hidden files, such as _metadata and names containing an equals sign.
    is_visible = ~substring("_metadata.file_name", 1, 1).isin("_", ".")
    return text_df.filter(is_visible).select(
        col("_metadata.file_path").alias("file_name"),
        make_valid_utf8("value").alias("line"),
    )


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode binary file contents into ``file_id``, ``line_no`` and ``line``.

    Follows text scan semantics: hidden files are skipped, a leading byte order mark is dropped,
    lines end at CRLF, LF or CR, and a trailing line terminator does not add an empty line.
    """
    text = regexp_replace(
        make_valid_utf8(col("content").cast("string")), LEADING_BYTE_ORDER_MARK, ""
    )
    split_lines = col("pieces")
    n_lines = size(split_lines) - (element_at(split_lines, -1) == "").cast("int")
    return (
        files_df.filter(~col("file_name").rlike(HIDDEN_FILE))
        .select("file_id", split(text, LINE_END).alias("pieces"))
        .select(
            "file_id",
            posexplode(F.slice(split_lines, 1, n_lines)).alias("offset", "line"),
        )
        .select("file_id", (col("offset").cast("bigint") + 1).alias("line_no"), "line")
    )
