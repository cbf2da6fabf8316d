"""Approximate top-K rankings using per-shard pruning, and their error against the exact rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tagatlas.operators import ranking
from tagatlas.operators.ranking import DEFAULT_K, top_k_per_group
from tagatlas.operators.tags import count_tags, merge_counts
from tagatlas.plans.inputs import extract_located_tags, load_located_tags
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize

PRUNING_FACTORS = (1, 3, 10)


def measure_pruning_error(
    occurrences: DataFrame,
    shard_col: str,
    k: int = DEFAULT_K,
    factors: Sequence[int] = PRUNING_FACTORS,
) -> DataFrame:
    """Compare the exact top K with the top K after pruning each shard to ``factor * k``, per country and factor.

    ``missing`` counts exact top-K tags absent from the pruned ranking, ``undercounted`` counts tags in
    the pruned ranking whose count is too low, and ``lost`` is their total shortfall. The shards are
    ranked once and the result is reused for all factors.
    """
    shard_counts = materialize(count_tags(occurrences, shard_col, "country"))
    exact_counts = merge_counts(shard_counts)
    exact_top_k = top_k_per_group(exact_counts, ["country"], k).select(
        "country", "tag", col("rnk").alias("true_rnk")
    )
    pruned_counts = (
        top_k_per_group(shard_counts, [shard_col, "country"], max(factors) * k)
        .withColumn("factor", explode(lit(list(factors))))
        .filter(col("rnk") <= col("factor") * k)
        .groupBy("country", "factor", "tag")
        .agg(F.sum("cnt").alias("cnt"))
    )
    comparison = (
        top_k_per_group(pruned_counts, ["country", "factor"], k)
        .join(exact_counts.withColumnRenamed("cnt", "true_cnt"), ["country", "tag"])
        .join(exact_top_k, ["country", "tag"], "left")
    )
    # Both rankings have the same length, so each false positive corresponds to one missing top-K tag.
    return comparison.groupBy("country", "factor").agg(
        expr("count_if(true_rnk IS NULL)").alias("missing"),
        expr("count_if(cnt < true_cnt)").alias("undercounted"),
        expr("sum(true_cnt - cnt)").alias("lost"),
        expr("every(rnk <=> true_rnk AND cnt = true_cnt)").alias("same_list"),
    )


def pruning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the raw dump's pruned ranking against its exact ranking."""
    lines = load_table(spark, data_dir, "photo_lines")
    boxes = load_table(spark, data_dir, "country_boxes")
    return measure_pruning_error(extract_located_tags(lines, boxes), "file_name")


def top_k_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's catalogue tags using only the top 30 from each storage farm."""
    return ranking.top_k_pruned(load_located_tags(spark, data_dir), "farm_id")
