"""Export tables in the jobs' text formats. Each query reads back and returns the lines it wrote."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators.ranking import ranked_lists, top_k_per_group
from tagatlas.operators.tags import merge_counts
from tagatlas.operators.words import count_words, tokenize
from tagatlas.sinks import text
from tagatlas.sources.lines import read_lines, explode_file_lines
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import resolve_output_folder


def _export(
    df: DataFrame, write_fn: Callable[..., None], output: str | None, **options: int
) -> DataFrame:
    folder = resolve_output_folder(df.sparkSession, output, write_fn.__name__)
    write_fn(df, folder, **options)
    return read_lines(df.sparkSession, [folder]).select("line")


def _load_merged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_counts(load_table(spark, data_dir, "tag_tallies"))


def write_word_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parts: int = text.WORD_COUNT_PARTS,
) -> DataFrame:
    """Export the word counts of the ``text_files`` table as ``word<TAB>count`` lines."""
    counts = count_words(
        tokenize(explode_file_lines(load_table(spark, data_dir, "text_files")))
    )
    return _export(counts, text.write_word_counts, output, parts=parts)


def write_tag_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the merged tag counts as ``country:tag<TAB>count`` lines."""
    return _export(_load_merged_counts(spark, data_dir), text.write_tag_counts, output)


def write_top_k_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each country's top ten tags from the merged counts, one line per rank."""
    ranked = top_k_per_group(_load_merged_counts(spark, data_dir), ["country"])
    return _export(ranked, text.write_top_k_rows, output)


def write_top_k_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each country's top ten tags from the merged counts, one line per country."""
    ranked = top_k_per_group(_load_merged_counts(spark, data_dir), ["country"])
    return _export(ranked_lists(ranked), text.write_top_k_lists, output)
