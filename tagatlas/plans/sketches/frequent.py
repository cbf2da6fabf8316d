"""Approximate frequent items in bounded memory, with error bounds independent of input order.

Spark's frequent-items sketch allocates at least 4/3 as many slots as the number of tracked items,
and its maximum count error is 3.5 / slots of all occurrences. It reports an item only when its
count is guaranteed to exceed that error.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from tagatlas.operators.ranking import DEFAULT_K, ranking_order, top_k_per_group
from tagatlas.operators.words import tokenize
from tagatlas.plans.inputs import load_located_tags
from tagatlas.session import get_shuffle_partitions
from tagatlas.sources.tables import load_table

# 8,192 slots: count error is at most 0.043% of the total, and every tag above 0.086% is reported.
TRACKED_TAGS = 6_000
# 65,536 slots: count error is at most 0.0054% of the total.
TRACKED_WORDS = 49_000
# Midpoint between the share that must be reported (0.1%) and the share that must be excluded (0.08%).
HEAVY_HITTER_SHARE = 0.0009


def estimate_frequent_items(
    df: DataFrame, group_col: str, item_col: str, max_tracked: int
) -> DataFrame:
    """Return each group's frequent items, with ``est_cnt`` and the group's exact ``total``.

    Sketches are merged in a two-level tree with similar fan-in, so no task receives one from every partition.
    """
    branch = spark_partition_id() % (
        math.isqrt(get_shuffle_partitions(df.sparkSession)) + 1
    )
    partial_sketches = (
        df.withColumn("branch", branch)
        .groupBy(group_col, "branch")
        .agg(
            expr(f"approx_top_k_accumulate({item_col}, {max_tracked})").alias("sketch"),
            count(item_col).alias("total"),
        )
    )
    merged_sketches = partial_sketches.groupBy(group_col).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_tracked})")).alias(
        item_col, "est_cnt"
    )
    return merged_sketches.select(group_col, estimates, "total")


def estimate_top_tags(
    occurrences: DataFrame, k: int = DEFAULT_K, max_tracked: int = TRACKED_TAGS
) -> DataFrame:
    """Return the top K tags per country by estimated count."""
    estimates = estimate_frequent_items(
        occurrences.select("country", "tag"), "country", "tag", max_tracked
    )
    ranked = top_k_per_group(estimates, ["country"], k, ranking_order("est_cnt"))
    return ranked.select("country", "rnk", "tag", "est_cnt", "total")


def find_heavy_hitter_words(
    lines: DataFrame,
    min_share: float = HEAVY_HITTER_SHARE,
    max_tracked: int = TRACKED_WORDS,
) -> DataFrame:
    """Return the words whose estimated count is at least ``min_share`` of the total word count."""
    # Group by a constant key: a global sketch merge fails on empty partitions.
    tokens = tokenize(lines.select("line", lit(0).alias("corpus")))
    estimates = estimate_frequent_items(tokens, "corpus", "word", max_tracked).drop(
        "corpus"
    )
    return estimates.filter(col("est_cnt") >= min_share * col("total"))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's top ten tags in bounded memory, with count error within 0.1% of its total."""
    return estimate_top_tags(load_located_tags(spark, data_dir))


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using memory independent of vocabulary size."""
    return find_heavy_hitter_words(load_table(spark, data_dir, "corpus_lines"))
