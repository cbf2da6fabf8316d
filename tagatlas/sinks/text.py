"""Text writers: ``key<TAB>value`` lines, sorted within each file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, replace

from tagatlas.functions.text import escape_line_breaks
from tagatlas.sources.boxes import CSV_OPTIONS

WORD_COUNT_PARTS = 3


def write_word_counts(
    counts: DataFrame, path: str, parts: int = WORD_COUNT_PARTS
) -> None:
    """Write ``word<TAB>count`` lines into ``parts`` files, each sorted by word."""
    sorted_df = counts.repartition(parts, "word").sortWithinPartitions("word")
    sorted_df.select(concat_ws("\t", "word", "cnt")).write.text(path)


def write_tag_counts(counts: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``country:tag<TAB>count`` lines, each file sorted by ``country:tag``."""
    keyed_df = counts.withColumn(
        "key", escape_line_breaks(concat_ws(":", "country", "tag"))
    )
    keyed_df.sortWithinPartitions("key").select(
        concat_ws("\t", "key", "cnt")
    ).write.mode(mode).text(path)


def format_top_k_line() -> Column:
    """Format a ranked row as ``country<TAB>tag:count``, replacing tabs in the tag with colons."""
    tag_count = concat_ws(":", replace(col("tag"), lit("\t"), lit(":")), "cnt")
    return escape_line_breaks(concat_ws("\t", "country", tag_count))


def write_top_k_rows(ranked: DataFrame, path: str) -> None:
    """Write one line per ranked row, each file sorted by country and then rank."""
    sorted_df = ranked.repartition("country").sortWithinPartitions("country", "rnk")
    sorted_df.select(format_top_k_line()).write.text(path)


def write_top_k_lists(lists: DataFrame, path: str) -> None:
    """Write one ``country<TAB>tag:count, tag:count`` line per country, each file sorted by country."""
    line = escape_line_breaks(concat_ws("\t", "country", "top_tags"))
    lists.sortWithinPartitions("country").select(line).write.text(path)


def write_boxes(boxes: DataFrame, path: str) -> None:
    """Write a bounding box table as CSV that round-trips losslessly."""
    boxes.write.options(**CSV_OPTIONS).csv(path)
