"""Assign photos to country bounding boxes, and analyze box overlaps, coverage gaps and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tagatlas.functions.geo import is_valid_point
from tagatlas.functions.tags import tag_array_size
from tagatlas.operators import boxes as spatial
from tagatlas.plans.inputs import load_located_photos
from tagatlas.sinks.tables import read_back, write_partitioned, write_table
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

POINT_COLUMNS = ("photo_id", "longitude", "latitude")


def count_overlap_wins(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count the photos assigned to each country over each overlapping box, and the ties broken by ordinal."""
    return (
        spatial.find_competing_boxes(photos, boxes)
        .groupBy("country", "rival")
        .agg(count("*").alias("records"), count_if("tied").alias("tied"))
    )


def assign_unmatched_to_nearest_box(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return photos with valid coordinates outside every box, with the nearest box's country and distance."""
    located = spatial.assign_country(photos.filter(is_valid_point()), boxes, "left")
    # Materialize so codegen does not fuse the two lookups into a method too large for the JIT to compile.
    unmatched = materialize(
        located.filter(col("ordinal").isNull()).select(photos.columns)
    )
    return spatial.with_nearest_box(unmatched, boxes)


def count_reassignments(
    photos: DataFrame, old_boxes: DataFrame, new_boxes: DataFrame
) -> DataFrame:
    """Count photos and tag occurrences per (old country, new country) pair, including null countries."""
    old_assignments = spatial.assign_country(photos, old_boxes, "left").select(
        "longitude", "latitude", "user_tags", col("country").alias("old_country")
    )
    return (
        spatial.assign_country(old_assignments, new_boxes, "left")
        .groupBy("old_country", col("country").alias("new_country"))
        .agg(
            count("*").alias("records"),
            F.sum(tag_array_size(col("user_tags"))).alias("occurrences"),
        )
    )


def assign_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each photo a country and write the result partitioned by country, including a null partition."""
    located = load_located_photos(spark, data_dir, "left").select(
        *POINT_COLUMNS, "ordinal", "country"
    )
    folder = resolve_output_folder(spark, output, "assign_country")
    write_partitioned(located, folder, "country")
    return read_back(located, folder)


def box_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every box that contains each photo, with the distance to its centre."""
    photos = load_table(spark, data_dir, "photos")
    boxes = load_table(spark, data_dir, "country_boxes")
    return spatial.box_join(photos, boxes).select(
        "photo_id", "ordinal", "country", "distance"
    )


def contested_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which overlapping boxes match the same photos, and which country is assigned."""
    return count_overlap_wins(
        load_table(spark, data_dir, "photos"),
        load_table(spark, data_dir, "country_boxes"),
    )


def nearest_box_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country for photos outside every box, such as those offshore or near the antimeridian."""
    photos = load_table(spark, data_dir, "photos").select(*POINT_COLUMNS)
    return assign_unmatched_to_nearest_box(
        photos, load_table(spark, data_dir, "country_boxes")
    )


def box_fix_impact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corrected box table, and report how many photos and tags are reassigned between countries."""
    boxes = load_table(spark, data_dir, "country_boxes")
    fixes = load_table(spark, data_dir, "box_fixes")
    new_boxes = write_table(
        spatial.upsert_boxes(boxes, fixes),
        resolve_output_folder(spark, output, "box_fix_impact"),
    )
    return count_reassignments(load_table(spark, data_dir, "photos"), boxes, new_boxes)
