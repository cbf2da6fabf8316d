"""Count and rank the tags of raw photo dumps by country.

Each ``run_`` function reads from a path, fails if the output folder exists, writes text there and
returns the rows it wrote. Line breaks in tags are preserved in those rows but percent-encoded in the text.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, encode, greatest, least, lit

from tagatlas.operators.ranking import (
    DEFAULT_K,
    effective_k,
    ranked_lists,
    top_k_per_group,
    top_k_pruned,
)
from tagatlas.operators.tags import count_tags
from tagatlas.plans.inputs import extract_located_tags
from tagatlas.sinks.text import format_top_k_line, write_top_k_lists, write_top_k_rows
from tagatlas.sources.lines import read_lines
from tagatlas.sources.tables import load_table, table_path
from tagatlas.storage.count_folders import (
    read_source_ids,
    read_count_folders,
    read_counts,
    build_source_id,
    write_count_lines,
)
from tagatlas.storage.count_table import open_count_table
from tagatlas.storage.files import require_absent
from tagatlas.storage.scratch import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

MIN_COUNT, MAX_COUNT = -(2**63), 2**63 - 1


def run_tag_count(
    spark: SparkSession, dump_path: str, output: str, boxes: DataFrame
) -> DataFrame:
    """Compute exact tag counts per country."""
    require_absent(spark, output)
    counts = materialize(
        count_tags(
            extract_located_tags(read_lines(spark, [dump_path]), boxes), "country"
        )
    )
    write_count_lines(counts, output, build_source_id(dump_path, boxes))
    return counts


def run_top_k_from_counts(
    spark: SparkSession, counts_path: str, output: str, k: int = DEFAULT_K
) -> DataFrame:
    """Rank stored counts per country, read from count lines or the completed folder of either counting job.

    Duplicate lines for a tag are ranked separately, not summed.
    """
    require_absent(spark, output)
    ranked = _write_ranking(read_counts(spark, counts_path), output, k)
    return ranked.withColumn("out_line", format_top_k_line())


def run_top_tags_pruned(
    spark: SparkSession,
    dump_path: str,
    output: str,
    boxes: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Approximate each country's top tags in one job, keeping only its top ``3 * k`` from each input file.

    Ties are broken by UTF-16 code unit order, matching JVM string comparison.
    """
    require_absent(spark, output)
    occurrences = extract_located_tags(read_lines(spark, [dump_path]), boxes)
    ranked = top_k_pruned(occurrences, "file_name", k, ties=encode("tag", "UTF-16BE"))
    top_tag_lists = materialize(ranked_lists(ranked).select("country", "top_tags"))
    write_top_k_lists(top_tag_lists, output)
    return top_tag_lists


def run_top_tags_exact(
    spark: SparkSession,
    dump_path: str,
    counts_folder: str,
    output: str,
    boxes: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compute each country's exact top tags in two stages: :func:`ensure_counts_table`, then rank those counts."""
    k = effective_k(k)
    require_absent(spark, output)
    ensure_counts_table(spark, dump_path, counts_folder, boxes)
    return _write_ranking(read_count_folders(spark, [counts_folder]), output, k)


def ensure_counts_table(
    spark: SparkSession, dump_path: str, counts_folder: str, boxes: DataFrame
) -> None:
    """Write the dump's counts to the folder, unless either counting job has already done so.

    Existing counts are reused without reading the dump, so restarting or changing K is cheap. A table
    left incomplete by an interrupted run is recomputed. If the folder contains counts for a different
    dump path or different boxes, or any unrelated files, an error is raised and it is left unchanged.
    """
    source_id = build_source_id(dump_path, boxes)
    stored_source_ids = read_source_ids(spark, counts_folder)
    if stored_source_ids is None:
        counts = count_tags(
            extract_located_tags(read_lines(spark, [dump_path]), boxes), "country"
        )
        open_count_table(spark, counts_folder).replace(
            counts, spark.range(1, numPartitions=1).select(lit(source_id))
        )
    elif stored_source_ids == [source_id]:
        logger.info("Reusing the counts in %s", counts_folder)
    else:
        raise ValueError(
            f"{counts_folder} holds counts of another dump than {dump_path}, or for other boxes"
        )


def run_rank_count_folders(
    spark: SparkSession, folders: Sequence[str], output: str, k: int = DEFAULT_K
) -> DataFrame:
    """Rank each country's all-time top tags across completed counts folders from either counting job.

    ``cnt`` is a tag's total across all folders, and ``runs`` is the number of folders containing it. Empty tags
    are dropped; zero and negative totals are still ranked. Totals that overflow 64 bits are ranked exactly,
    then clamped to the bigint range in the output.
    """
    k = effective_k(k)
    require_absent(spark, output)
    counts = read_count_folders(spark, folders).filter(col("tag") != "")
    totals = counts.groupBy("country", "tag").agg(
        F.sum(col("cnt").cast("decimal(19, 0)")).alias("cnt"),
        count_distinct("folder").alias("runs"),
    )
    clamped_count = (
        greatest(least("cnt", lit(MAX_COUNT)), lit(MIN_COUNT))
        .cast("bigint")
        .alias("cnt")
    )
    ranked = materialize(
        top_k_per_group(totals, ["country"], k).select(
            "country", "rnk", "tag", clamped_count, "runs"
        )
    )
    write_top_k_rows(ranked, output)
    return ranked


def _write_ranking(counts: DataFrame, output: str, k: int) -> DataFrame:
    ranked = materialize(
        top_k_per_group(counts, ["country"], k).select("country", "rnk", "tag", "cnt")
    )
    write_top_k_rows(ranked, output)
    return ranked


def tag_count_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the raw dump's tags per country and write the counts as text."""
    folder = resolve_output_folder(spark, output, "tag_count_by_country")
    boxes = load_table(spark, data_dir, "country_boxes")
    return run_tag_count(spark, table_path(data_dir, "photo_lines"), folder, boxes)


def top_k_from_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each country's top ten stored count lines, one line per rank."""
    folder = resolve_output_folder(spark, output, "top_k_from_counts")
    return run_top_k_from_counts(spark, table_path(data_dir, "count_lines"), folder)


def top_tags_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a top-ten tag list per country from the raw dump, pruning candidates per input file."""
    folder = resolve_output_folder(spark, output, "top_tags_by_country")
    boxes = load_table(spark, data_dir, "country_boxes")
    return run_top_tags_pruned(
        spark, table_path(data_dir, "photo_lines"), folder, boxes
    )


def top_tags_exact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all tag counts of the raw dump, then write each country's exact top ten from them."""
    folder = resolve_output_folder(spark, output, "top_tags_exact")
    dump_path = table_path(data_dir, "photo_lines")
    boxes = load_table(spark, data_dir, "country_boxes")
    return run_top_tags_exact(
        spark, dump_path, f"{folder}/counts", f"{folder}/top", boxes
    )
