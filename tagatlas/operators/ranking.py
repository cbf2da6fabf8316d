"""Top-K ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    ln,
    sort_array,
    spark_partition_id,
    struct,
)

from tagatlas.operators.joins import join_aggregate
from tagatlas.operators.tags import count_tags, merge_counts
from tagatlas.storage.scratch import materialize

DEFAULT_K = 10
PRUNING_FACTOR = 3


def effective_k(k: int) -> int:
    """Return K if it is positive, otherwise the default of 10."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise TypeError(f"K must be an integer, not {k!r}")
    return k if k > 0 else DEFAULT_K


def ranking_order(measure: str = "cnt", name: str | Column = "tag") -> list[Column]:
    """Return the default sort order: ``measure`` descending, then ``name`` ascending in binary order, nulls last."""
    return [desc(measure), asc_nulls_last(name)]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int = DEFAULT_K,
    order: Sequence[Column] | None = None,
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep each group's top K rows, numbered from 1 without ties. The default order is ``cnt`` descending.

    Each input partition emits only its local top K per group, so no task receives all rows of a skewed group.
    Spark does this automatically up to a threshold on K; above it, an explicit per-partition ranking is added.
    """
    k = effective_k(k)
    order = order or ranking_order()

    def take_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn("_part", spark_partition_id()), [*group_cols, "_part"]
        ).drop("_part")
    return take_top_k(df, group_cols).withColumn(rank_col, col(rank_col).cast("bigint"))


def top_tags(
    occurrences: DataFrame, group_cols: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Return each group's exact K most frequent tags, as the group columns, ``rnk``, ``tag`` and ``cnt``."""
    return top_k_per_group(count_tags(occurrences, *group_cols), group_cols, k).select(
        *group_cols, "rnk", "tag", "cnt"
    )


def top_k_pruned(
    occurrences: DataFrame,
    shard_col: str,
    k: int = DEFAULT_K,
    factor: int = PRUNING_FACTOR,
    ties: str | Column = "tag",
) -> DataFrame:
    """Approximate each country's top K tags by merging only the top ``factor * k`` from each shard.

    Counts are lower bounds, and a tag with low counts across many shards can be missed. The
    result is exact for a country with one shard, or with no shard over the limit. ``ties`` is the
    tie-breaker for equal counts, both during pruning and in the final ranking.
    """
    k = effective_k(k)
    order = ranking_order(name=ties)
    shard_counts = count_tags(occurrences, shard_col, "country")
    pruned_counts = top_k_per_group(
        shard_counts, [shard_col, "country"], max(1, factor * k), order
    )
    return top_k_per_group(merge_counts(pruned_counts), ["country"], k, order).select(
        "country", "rnk", "tag", "cnt"
    )


def ranked_lists(ranked: DataFrame) -> DataFrame:
    """Aggregate top-K rows into one row per country, with ``n_listed`` and a ``top_tags`` string like ``d:9, a:5``."""
    item = struct("rnk", concat_ws(":", "tag", "cnt").alias("text"))
    return ranked.groupBy("country").agg(
        count("*").cast("int").alias("n_listed"),
        array_join(sort_array(collect_list(item))["text"], ", ").alias("top_tags"),
    )


def top_k_by_tfidf(
    counts: DataFrame, group: str, item: str, spread: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return each group's top K items by TF-IDF, given one ``cnt`` row per group and item.

    ``spread`` names the output column for document frequency (the number of groups containing the item),
    and ``score`` is ``cnt * ln(total groups / document frequency)``. Scores are compared at six decimals,
    so that floating-point error cannot break a tie.
    """
    counts = materialize(counts)
    n_groups = counts.agg(count_distinct(group)).scalar()
    scored = join_aggregate(
        counts, counts.groupBy(item).agg(count("*").alias(spread)), item
    ).withColumn("score", col("cnt") * ln(n_groups / col(spread)))
    ranked = top_k_per_group(
        scored, [group], k, [F.round("score", 6).desc(), asc(item)]
    )
    return ranked.select(group, "rnk", item, "cnt", spread, "score")
