"""Tokenize lines of text and count words."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, explode_outer

from tagatlas.functions.text import is_blank, trim_text, split_words

# Words are never empty, so the empty string is a safe sentinel for a blank line.
BLANK_LINE_TOKEN = ""


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and trim the others."""
    return lines.filter(~is_blank(col("line"))).withColumn(
        "line", trim_text(col("line"))
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per ``word``."""
    return lines.withColumn("word", explode(split_words(col("line")))).drop("line")


def count_words(tokens: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each word per group, as ``cnt``."""
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("cnt"))


def count_empty_lines(lines: DataFrame) -> DataFrame:
    """Return a single row with the number of blank lines, ``empty_lines``."""
    return lines.agg(count_if(is_blank(col("line"))).alias("empty_lines"))


def count_words_and_blanks(lines: DataFrame) -> DataFrame:
    """Count words and blank lines, reporting blank lines under :data:`BLANK_LINE_TOKEN`.

    Both are computed in one pass, and unlike an accumulator the blank count stays exact when tasks are rerun.
    """
    tokens = lines.select(explode_outer(split_words(col("line"))).alias("word"))
    return count_words(tokens.fillna(BLANK_LINE_TOKEN, "word"))


def get_blank_line_count(word_counts: DataFrame) -> int:
    """Return the blank-line count from the result of :func:`count_words_and_blanks`."""
    row = word_counts.filter(col("word") == BLANK_LINE_TOKEN).select("cnt").first()
    return row.cnt if row else 0
