"""Approximate distinct counts and coordinate quantiles per country."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from tagatlas.functions.tags import parse_tags
from tagatlas.plans.inputs import load_located_photos
from tagatlas.sinks.tables import write_table
from tagatlas.storage.scratch import resolve_output_folder

# HyperLogLog with 2 ** 14 registers: at most 16 KiB, with a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def _build_hll_sketch(column: str, condition: Column) -> Column:
    """Build an HLL sketch over the matching rows. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(when(condition, xxhash64(column)), REGISTER_BITS)


def build_distinct_sketches(located_photos: DataFrame) -> DataFrame:
    """Return each country's exact ``records`` count and mergeable HLL sketches of its ``owners`` and ``tags``."""
    tags = located_photos.select(
        "country",
        "user_nsid",
        posexplode_outer(parse_tags(col("user_tags"))).alias("at", "tag"),
    )
    is_first_row_of_record = coalesce("at", lit(0)) == 0
    return tags.groupBy("country").agg(
        count_if(is_first_row_of_record).alias("records"),
        _build_hll_sketch("user_nsid", is_first_row_of_record).alias("owners"),
        _build_hll_sketch("tag", col("tag").isNotNull()).alias("tags"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads and estimate distinct counts per country and worldwide (null country)."""

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col, True)).alias(
            f"est_{sketch_col}"
        )

    agg_exprs = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        estimate_cardinality("tags"),
        estimate_cardinality("owners"),
    ]
    return (
        sketches.groupBy("country")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def estimate_coordinate_percentiles(located_photos: DataFrame) -> DataFrame:
    """Return each country's ``records`` count and the approximate 1st, 50th and 99th percentiles of each coordinate."""
    axes = {"lon": "longitude", "lat": "latitude"}
    country_stats = located_photos.groupBy("country").agg(
        count("*").alias("records"),
        *(
            percentile_approx(
                column, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias(axis)
            for axis, column in axes.items()
        ),
    )
    quantile_cols = (
        col(axis)[i].alias(f"{axis}_{name}")
        for axis in axes
        for i, name in enumerate(QUANTILES)
    )
    return country_stats.select("country", "records", *quantile_cols)


def approx_country_distincts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches for each country and use them to estimate distinct tags and owners."""
    sketches = build_distinct_sketches(load_located_photos(spark, data_dir))
    return estimate_distinct_counts(
        write_table(
            sketches, resolve_output_folder(spark, output, "approx_country_distincts")
        )
    )


def approx_country_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the coordinate range of each country's photos, to help tighten its bounding box."""
    return estimate_coordinate_percentiles(load_located_photos(spark, data_dir))
