"""Nearest-neighbour search for photos taken near the same location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tagatlas.functions.geo import is_valid_point
from tagatlas.operators.nearby import find_nearest_from_other_owners
from tagatlas.operators.ranking import DEFAULT_K
from tagatlas.sources.tables import load_table

RADIUS_DEGREES = 0.1


def deduplicate_photo_points(photos: DataFrame) -> DataFrame:
    """Deduplicate photos with valid coordinates by id, keeping the lowest (longitude, latitude, owner)."""
    min_version = F.min(struct("longitude", "latitude", "user_nsid")).alias("version")
    return (
        photos.filter(is_valid_point())
        .groupBy("photo_id")
        .agg(min_version)
        .select("photo_id", "version.*")
    )


def nearby_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each geotagged photo, list the ten nearest photos by other owners within 0.1 degrees."""
    return find_nearest_from_other_owners(
        deduplicate_photo_points(load_table(spark, data_dir, "photos")),
        DEFAULT_K,
        RADIUS_DEGREES,
    )
