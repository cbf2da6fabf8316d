"""Corpus queries for line filtering, tokenization, word counts and per-file statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from tagatlas.functions import text
from tagatlas.operators import words
from tagatlas.sources.lines import explode_file_lines
from tagatlas.sources.tables import load_table


def profile_files(lines: DataFrame) -> DataFrame:
    """Count the lines, blank lines, words and distinct words per file in one pass.

    Each line is counted once, under its first word, or under a null word if it is blank.
    """
    tokens = lines.select(
        "file_name", posexplode_outer(text.split_words(col("line"))).alias("at", "word")
    )
    word_stats = tokens.groupBy("file_name", "word").agg(
        count_if(coalesce("at", lit(0)) == 0).alias("lines"), count("word").alias("cnt")
    )
    return word_stats.groupBy("file_name").agg(
        F.sum("lines").alias("n_lines"),
        F.sum(when(col("word").isNull(), col("lines")).otherwise(0)).alias(
            "empty_lines"
        ),
        F.sum("cnt").alias("n_words"),
        count("word").alias("distinct_words"),
    )


def line_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, blank lines, words and distinct words in each corpus file."""
    return profile_files(load_table(spark, data_dir, "corpus_lines"))


def non_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank corpus lines, trimmed."""
    return words.non_blank_lines(load_table(spark, data_dir, "corpus_lines"))


def count_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank lines of the corpus."""
    return words.count_empty_lines(load_table(spark, data_dir, "corpus_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word occurrence in the corpus with its line id."""
    return words.tokenize(
        load_table(spark, data_dir, "corpus_lines").select("line_id", "line")
    )


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the ``text_files`` table."""
    return words.count_words(
        words.tokenize(explode_file_lines(load_table(spark, data_dir, "text_files")))
    )
