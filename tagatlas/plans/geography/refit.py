"""Refit box centres to photo centroids, so that overlaps are resolved by the actual photo distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tagatlas.operators.boxes import assign_country
from tagatlas.sinks.tables import write_table
from tagatlas.sources.photos import valid_coordinates
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

REFIT_ITERATIONS = 5


def refit_centres(
    photos: DataFrame, boxes: DataFrame, iterations: int = REFIT_ITERATIONS
) -> DataFrame:
    """Iteratively assign photos to boxes and move each centre to the centroid of its photos, as in k-means.

    Bounds never change, and a box without photos keeps its centre. ``first_records`` and
    ``last_records`` count a box's photos in the first and last iterations.
    """
    points = materialize(
        valid_coordinates(photos).groupBy("longitude", "latitude").count()
    )
    fitted = boxes.withColumn("first_records", lit(None).cast("bigint"))
    for _ in range(iterations):
        centroids = (
            assign_country(points, fitted)
            .groupBy("ordinal")
            .agg(
                F.sum("count").alias("records"),
                expr("sum(longitude * count) / sum(count)").alias("mean_lon"),
                expr("sum(latitude * count) / sum(count)").alias("mean_lat"),
            )
        )
        updated = fitted.join(centroids, "ordinal", "left").withColumns(
            {
                "centre_lon": coalesce("mean_lon", "centre_lon"),
                "centre_lat": coalesce("mean_lat", "centre_lat"),
                "first_records": coalesce("first_records", "records", lit(0)),
                "last_records": coalesce("records", lit(0)),
            }
        )
        fitted = materialize(
            updated.select(*boxes.columns, "first_records", "last_records")
        )
    return fitted


def refit_box_centres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the box table with refitted centres, and return each box's centre and first and last photo counts."""
    boxes = load_table(spark, data_dir, "country_boxes")
    fitted = refit_centres(load_table(spark, data_dir, "photos"), boxes)
    write_table(
        fitted.select(boxes.columns),
        resolve_output_folder(spark, output, "refit_box_centres"),
    )
    return fitted.select(
        "ordinal",
        "country",
        "centre_lon",
        "centre_lat",
        "first_records",
        "last_records",
    )
