"""Input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators.boxes import assign_country
from tagatlas.operators.tags import tag_occurrences
from tagatlas.sources.photos import GEOTAG_FIELDS, read_photos, valid_coordinates
from tagatlas.sources.tables import load_table


def load_located_photos(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Load the catalogue's photos with their ``country``; ``how="left"`` also keeps unmatched photos."""
    photos = load_table(spark, data_dir, "photos")
    boxes = load_table(spark, data_dir, "country_boxes")
    return assign_country(photos, boxes, how)


def load_located_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``tag`` for each catalogue photo that has a ``country``."""
    return tag_occurrences(load_located_photos(spark, data_dir))


def extract_located_tags(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per ``tag`` for each raw photo line that has a ``country``. Malformed lines are dropped."""
    return tag_occurrences(
        assign_country(valid_coordinates(read_photos(lines, GEOTAG_FIELDS)), boxes)
    )
