"""Impute missing photo coordinates from the same owner's geotagged photo nearest in time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, some, struct, when

from tagatlas.functions.geo import is_valid_point
from tagatlas.operators.boxes import assign_country
from tagatlas.operators.joins import join_aggregate
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize

MICROS_PER_SECOND = 1_000_000
MAX_GAP_SECONDS = 24 * 60 * 60


def impute_coordinates(
    photos: DataFrame, boxes: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Impute missing or invalid coordinates from the owner's geotagged photo nearest in time (the anchor).

    Rows with no anchor within ``max_gap_seconds`` get nulls. Ties are broken by earliest photo, then lowest id
    and coordinates. To avoid skew from prolific owners or cameras' default dates, rows are first aggregated by
    owner and timestamp, then sorted within time buckets of ``max_gap_seconds``. Each bucket's first and last
    anchors are replicated to the adjacent buckets so that matches can cross bucket boundaries.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    timestamped = photos.withColumns(
        {
            "moment": expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', date_taken)"
            ),
            "placed": coalesce(is_valid_point(), lit(False)),
        }
    )
    anchor = when(col("placed"), struct("moment", "photo_id", "longitude", "latitude"))
    timeline = timestamped.filter("date_taken IS NOT NULL").groupBy(
        "user_nsid", "moment"
    )
    timeline = materialize(
        timeline.agg(F.min(anchor).alias("anchor"), some(~col("placed")).alias("asked"))
    )
    timeline = timeline.withColumn(
        "period",
        expr(f"(moment - pmod(moment, {max_gap_micros})) DIV {max_gap_micros}"),
    )
    boundary_anchors = (
        timeline.filter("anchor IS NOT NULL")
        .groupBy("user_nsid", "period")
        .agg(F.min("anchor").alias("first"), F.max("anchor").alias("last"))
        .selectExpr(
            "user_nsid",
            "stack(2, period - 1, first, period + 1, last) AS (period, anchor)",
        )
        .withColumns({"moment": col("anchor.moment"), "asked": lit(False)})
    )
    bucket_window = Window.partitionBy("user_nsid", "period")
    nearest_anchors = (
        timeline.unionByName(boundary_anchors)
        .withColumn("before", F.max("anchor").over(bucket_window.orderBy("moment")))
        .withColumn(
            "after", F.min("anchor").over(bucket_window.orderBy(desc("moment")))
        )
        .withColumn(
            "near",
            expr(
                "if(after.moment - moment < moment - before.moment, after, nvl(before, after))"
            ),
        )
        .withColumn("gap", expr("abs(near.moment - moment)"))
        .filter(f"asked AND gap <= {max_gap_micros}")
        .selectExpr(
            "user_nsid",
            "moment",
            "gap",
            "near.photo_id AS anchor_id",
            "near.longitude",
            "near.latitude",
        )
    )
    unlocated = timestamped.filter("NOT placed").select(
        "photo_id", "user_nsid", "moment"
    )
    imputed = join_aggregate(
        unlocated,
        assign_country(nearest_anchors, boxes, "left"),
        ["user_nsid", "moment"],
        "left",
    )
    coordinate_exprs = ["longitude AS est_lon", "latitude AS est_lat"]
    return imputed.selectExpr(
        "photo_id",
        "anchor_id",
        *coordinate_exprs,
        f"gap DIV {MICROS_PER_SECOND} AS gap_seconds",
        "country",
    )


def locate_by_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates and country from the owner's geotagged photo nearest in time, within one day."""
    return impute_coordinates(
        load_table(spark, data_dir, "photos"),
        load_table(spark, data_dir, "country_boxes"),
    )
