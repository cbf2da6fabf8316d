"""Tag distribution by country, year and media type."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    log2,
    min_by,
    struct,
    year,
)

from tagatlas.operators import tags
from tagatlas.operators.joins import join_aggregate
from tagatlas.plans.inputs import load_located_tags

CUBE_DIMENSIONS = ("country", "taken_year", "marker")
MIN_HOME_SUPPORT = 3


def measure_locality(counts: DataFrame) -> DataFrame:
    """Compute each tag's top country, that country's share, and the entropy in bits from per-country counts."""
    share = col("share")
    return (
        counts.withColumn(
            "share", col("cnt") / F.sum("cnt").over(Window.partitionBy("tag"))
        )
        .groupBy("tag")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("countries"),
            min_by("country", struct(-col("cnt"), "country")).alias("top_country"),
            F.max(share).alias("top_share"),
            F.abs(F.sum(share * log2(share))).alias("entropy"),
        )
    )


def find_tag_country_mismatches(
    occurrences: DataFrame, min_support: int = MIN_HOME_SUPPORT
) -> DataFrame:
    """Find photos with a tag whose home country differs from the photo's country.

    A tag's support in a country is its number of distinct owners there. It has a home country if its
    total support is at least ``min_support`` and one country accounts for at least two thirds of it.
    """
    home_countries = (
        occurrences.groupBy("tag", col("country").alias("home_country"))
        .agg(count_distinct("user_nsid").alias("home_support"))
        .withColumn(
            "total_support", F.sum("home_support").over(Window.partitionBy("tag"))
        )
        .filter(col("total_support") >= min_support)
        .filter("3 * home_support >= 2 * total_support")
    )
    mismatches = join_aggregate(occurrences, home_countries, "tag").filter(
        col("country") != col("home_country")
    )
    # Deduplicate on a single struct so that the join can still split a skewed tag.
    return (
        mismatches.select(
            struct("photo_id", "country", *home_countries.columns).alias("flag")
        )
        .distinct()
        .select("flag.*")
    )


def build_tag_usage_cube(occurrences: DataFrame) -> DataFrame:
    """Count occurrences, distinct tags and owners by country, year taken and marker, with all subtotals.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for year and 1 for marker.
    Tags and owners are pre-aggregated to the finest grain in one pass, before the cube expands rows eightfold.
    """
    unpivoted = occurrences.withColumn("taken_year", year("date_taken")).selectExpr(
        *CUBE_DIMENSIONS, "stack(2, true, tag, false, user_nsid) AS (is_tag, value)"
    )
    base_counts = unpivoted.groupBy(*CUBE_DIMENSIONS, "is_tag", "value").count()
    dim_subsets = (
        dims
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    )
    grouping_sets = [["is_tag", "value", *dims] for dims in dim_subsets]
    grouped = base_counts.groupingSets(
        grouping_sets, "is_tag", "value", *CUBE_DIMENSIONS
    )
    return (
        grouped.agg(
            grouping_id().cast("int").alias("totalled"), F.sum("count").alias("uses")
        )
        .groupBy("totalled", *CUBE_DIMENSIONS)
        .agg(
            expr("sum(uses) FILTER (WHERE is_tag) AS cnt"),
            count_if("is_tag").alias("distinct_tags"),
            expr("count(value) FILTER (WHERE NOT is_tag) AS owners"),
        )
    )


def count_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag occurrences per country."""
    return tags.count_tags(load_located_tags(spark, data_dir), "country")


def tag_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish local tags from global ones by how evenly each is distributed across countries."""
    return measure_locality(count_tags(spark, data_dir))


def suspect_geotags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag photos with a tag associated with another country, to detect bad geotags and bounding boxes."""
    return find_tag_country_mismatches(load_located_tags(spark, data_dir))


def tag_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tag occurrences, distinct tags and owners by country, year and media type, with subtotals."""
    return build_tag_usage_cube(load_located_tags(spark, data_dir))
