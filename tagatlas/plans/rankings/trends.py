"""Tag rankings over time."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, trunc, when, year

from tagatlas.operators.joins import join_aggregate
from tagatlas.operators.ranking import (
    DEFAULT_K,
    ranking_order,
    top_k_per_group,
    top_tags,
)
from tagatlas.operators.tags import count_tags, merge_counts
from tagatlas.plans.inputs import extract_located_tags, load_located_tags
from tagatlas.sources.counts import read_tag_counts
from tagatlas.sources.tables import load_table
from tagatlas.storage.monthly_table import MonthlyTable
from tagatlas.storage.scratch import materialize, resolve_output_folder

HISTORY_SCHEMA = "country string, month_start date, rnk bigint, tag string, cnt bigint"


def filter_by_month_taken(photos: DataFrame, month: datetime.date) -> DataFrame:
    """Filter to photos taken in the given date's month, using a ``date_taken`` range to allow predicate pushdown."""
    month_start = lit(month.replace(day=1))
    start_ts, end_ts = (
        day.cast("timestamp_ntz") for day in (month_start, add_months(month_start, 1))
    )
    return photos.filter((col("date_taken") >= start_ts) & (col("date_taken") < end_ts))


def rank_by_month(occurrences: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each country's top tags for every month in which photos were taken."""
    dated = occurrences.filter(col("date_taken").isNotNull())
    month_start = trunc(col("date_taken").cast("date"), "month")
    return top_tags(
        dated.withColumn("month_start", month_start), ["country", "month_start"], k
    )


def rank_by_yearly_growth(occurrences: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the K tags with the largest year-over-year increase in count, per country and upload year."""
    dated = occurrences.filter(col("date_uploaded").isNotNull())
    yearly_counts = count_tags(
        dated.withColumn("upload_year", year("date_uploaded")), "country", "upload_year"
    )
    prev_year_window = (
        Window.partitionBy("country", "tag").orderBy("upload_year").rangeBetween(-1, -1)
    )
    gains = (
        yearly_counts.withColumn(
            "prev_cnt", coalesce(F.sum("cnt").over(prev_year_window), lit(0))
        )
        .withColumn("gain", col("cnt") - col("prev_cnt"))
        .filter(col("gain") > 0)
    )
    ranked = top_k_per_group(
        gains, ["country", "upload_year"], k, ranking_order("gain")
    )
    return ranked.select(
        "country", "upload_year", "rnk", "tag", "cnt", "prev_cnt", "gain"
    )


def compare_rankings(
    old_counts: DataFrame, new_counts: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the old rank, new rank and ``movement`` of every tag in its country's old or new top K.

    A candidate's rank, which may exceed K, is the number of tags that sort at or before it. Counting
    these for at most ``2 * k`` candidates per country takes one pass and avoids a full sort of each country.
    """
    counts = materialize(
        old_counts.withColumn("side", lit("old")).unionByName(
            new_counts.withColumn("side", lit("new"))
        )
    )
    top_k_keys = materialize(
        top_k_per_group(counts, ["side", "country"], k).select("country", "tag")
    )
    candidates = counts.join(top_k_keys, ["country", "tag"], "left_semi")
    other_counts = counts.select(
        "side", "country", col("tag").alias("other"), col("cnt").alias("other_cnt")
    )
    ranks = (
        join_aggregate(other_counts, candidates, ["side", "country"])
        .filter("other_cnt > cnt OR (other_cnt = cnt AND other <= tag)")
        .groupBy("country", "tag")
        .agg(
            *(
                F.sum(when(col("side") == side, 1)).alias(f"{side}_rnk")
                for side in ("old", "new")
            )
        )
    )
    old_rank = col("old_rnk")
    new_rank = col("new_rnk")
    movement = (
        when(old_rank.isNull() | (old_rank > k), "entered")
        .when(new_rank.isNull() | (new_rank > k), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return ranks.withColumn("movement", movement)


def top_tags_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: datetime.date | None = None,
) -> DataFrame:
    """Write the history of each country's top ten tags, partitioned by month.

    If ``month`` is given, recompute only that month and overwrite its partition in the table at ``output``.
    """
    history = MonthlyTable(
        spark, resolve_output_folder(spark, output, "top_tags_by_month"), HISTORY_SCHEMA
    )
    occurrences = load_located_tags(spark, data_dir)
    if month is None:
        history.create(rank_by_month(occurrences))
    else:
        history.replace_month(
            month, rank_by_month(filter_by_month_taken(occurrences, month))
        )
    return history.read()


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's ten tags with the largest year-over-year growth."""
    return rank_by_yearly_growth(load_located_tags(spark, data_dir))


def top_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's top ten tags in the raw dump with its top ten across all stored previous runs."""
    lines = load_table(spark, data_dir, "photo_lines")
    boxes = load_table(spark, data_dir, "country_boxes")
    stored_counts = read_tag_counts(load_table(spark, data_dir, "count_lines"))
    # Stored counts can use the full 64-bit range, so sum them as decimals to avoid overflow.
    previous_counts = merge_counts(
        stored_counts.withColumn("cnt", col("cnt").cast("decimal(19, 0)"))
    )
    return compare_rankings(
        previous_counts, count_tags(extract_located_tags(lines, boxes), "country")
    )
