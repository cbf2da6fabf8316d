"""Queries over the partial tag counts produced by earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    sort_array,
    sqrt,
    struct,
)

from tagatlas.operators import boxes, ranking, tags
from tagatlas.operators.cooccurrence import ordered_pairs
from tagatlas.operators.joins import is_broadcastable
from tagatlas.operators.ordering import in_order_with_positions
from tagatlas.sinks.tables import write_table
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder


def write_sorted_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write the counts sorted by country, descending count and tag, with row numbers ``pos`` (global) and ``country_pos``.

    The rows are sorted once and written from their sorted partitions. A second sort is needed only if
    there are too many countries to broadcast their start offsets.
    """
    order = [asc("country"), *ranking.ranking_order()]
    with in_order_with_positions(
        counts.select("country", "tag", "cnt"), order, "pos"
    ) as numbered:
        country_offsets = materialize(
            numbered.groupBy("country").agg(F.min("pos").alias("start"))
        )
        if is_broadcastable(country_offsets):
            ordered = numbered.join(broadcast(country_offsets), "country")
        else:
            ordered = numbered.join(country_offsets, "country").orderBy("pos")
        return write_table(
            ordered.selectExpr(
                "pos", "country", "pos - start + 1 AS country_pos", "tag", "cnt"
            ),
            path,
        )


def compute_country_similarity(counts: DataFrame) -> DataFrame:
    """Compute the cosine similarity of positive tag counts for each pair of countries that share a tag.

    Pairs are generated per shared tag. A tag has at most one row per country, however popular it is,
    and the products are partially aggregated in the task that generates them.
    """
    positive_counts = counts.filter(col("cnt") > 0).withColumn(
        "cnt", col("cnt").cast("double")
    )
    norms = positive_counts.groupBy("country").agg(sqrt(F.sum(col("cnt") * col("cnt"))))
    countries_by_tag = positive_counts.groupBy("tag").agg(
        sort_array(collect_list(struct("country", "cnt"))).alias("items")
    )
    dot_products = (
        ordered_pairs(countries_by_tag)
        .groupBy(
            col("a.country").alias("country_a"), col("b.country").alias("country_b")
        )
        .agg(
            count("*").alias("shared_tags"),
            F.sum(col("a.cnt") * col("b.cnt")).alias("product"),
        )
    )
    return (
        dot_products.join(norms.toDF("country_a", "length_a"), "country_a")
        .join(norms.toDF("country_b", "length_b"), "country_b")
        .selectExpr(
            "country_a",
            "country_b",
            "shared_tags",
            "product / (length_a * length_b) AS cosine",
        )
    )


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial counts of all batches into one count per country and tag."""
    return tags.merge_counts(load_table(spark, data_dir, "tag_tallies"))


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten tags of each country by total count."""
    ranked = ranking.top_k_per_group(merge_counts(spark, data_dir), ["country"])
    return ranked.select("country", "rnk", "tag", "cnt")


def sort_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all partial counts with row numbers, globally sorted when the files are read in name order."""
    return write_sorted_counts(
        load_table(spark, data_dir, "tag_tallies"),
        resolve_output_folder(spark, output, "sort_counts"),
    )


def country_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country code's integer id and bounding box to the partial counts. Unknown codes get nulls."""
    partial_counts = load_table(spark, data_dir, "tag_tallies")
    return boxes.country_ids(
        partial_counts, load_table(spark, data_dir, "country_boxes")
    )


def country_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare countries by the cosine similarity of their full tag count vectors."""
    return compute_country_similarity(merge_counts(spark, data_dir))
