"""Per-country summary statistics and photographer movement between countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, posexplode

from tagatlas.functions.tags import parse_tags
from tagatlas.operators.ordering import slice_by_range, with_previous
from tagatlas.plans.inputs import load_located_photos
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize


def summarize_countries(located: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute exact record, owner and tag totals for each box's country, with zeros for countries without data.

    The photos are geocoded once and materialized as a narrow table. Each distinct count then runs as a
    separate two-stage aggregation over only the columns it needs.
    """
    located = materialize(
        located.select("country", "user_nsid", "marker", "photo_id", "user_tags")
    )
    owner_stats = (
        located.groupBy("country", "user_nsid")
        .agg(count("*").alias("records"), count_if(col("marker") == 1).alias("videos"))
        .groupBy("country")
        .agg(
            F.sum("records").alias("records"),
            F.sum("videos").alias("videos"),
            count("user_nsid").alias("owners"),
            F.max("records").alias("top_owner_records"),
        )
    )
    photo_stats = located.groupBy("country").agg(
        count_distinct("photo_id").alias("distinct_photos")
    )
    tag_stats = (
        located.select(
            "country", posexplode(parse_tags(col("user_tags"))).alias("at", "tag")
        )
        .groupBy("country")
        .agg(
            count_if(col("at") == 0).alias("tagged"),
            count("*").alias("occurrences"),
            count_distinct("tag").alias("distinct_tags"),
        )
    )
    summary = boxes.select("country")
    for stats in (owner_stats, photo_stats, tag_stats):
        summary = summary.join(stats, "country", "left")
    return summary.fillna(0).select(
        "country",
        "records",
        "distinct_photos",
        "videos",
        "tagged",
        "owners",
        "occurrences",
        "distinct_tags",
        "top_owner_records",
    )


def count_country_transitions(located: DataFrame) -> DataFrame:
    """Count country changes between each owner's consecutive photos, and the distinct owners per country pair."""
    sort_columns = ["date_taken", "photo_id", "country"]
    # Duplicate rows add no transitions, so deduplicate before sorting.
    visits = (
        located.filter(col("date_taken").isNotNull())
        .select("user_nsid", *sort_columns)
        .distinct()
    )
    transitions = with_previous(
        slice_by_range(visits, visits.columns),
        ["user_nsid"],
        sort_columns,
        "country",
        "from_country",
    )
    return (
        transitions.filter(col("from_country") != col("country"))
        .groupBy("from_country", col("country").alias("to_country"))
        .agg(count("*").alias("moves"), count_distinct("user_nsid").alias("owners"))
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the record, video, owner and tag counts underlying each country's ranking."""
    return summarize_countries(
        load_located_photos(spark, data_dir),
        load_table(spark, data_dir, "country_boxes"),
    )


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photographers' moves between countries, ordering their photos by capture time."""
    return count_country_transitions(load_located_photos(spark, data_dir))
