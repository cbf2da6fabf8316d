"""Parse raw text into typed tables, and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.sinks.tables import write_table
from tagatlas.sources import counts, lines, photos
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import resolve_output_folder


def load_photo_dump(dump: DataFrame, folder: str) -> DataFrame:
    """Write raw photo lines to the typed table ``photos``, and lines with too few fields to ``quarantine``."""
    write_table(photos.find_short_lines(dump), f"{folder}/quarantine")
    return write_table(photos.read_photos(dump), f"{folder}/photos")


def load_count_lines(count_lines: DataFrame, folder: str) -> DataFrame:
    """Write count lines to the typed table ``counts``, and malformed lines to ``quarantine``."""
    write_table(counts.find_malformed_lines(count_lines), f"{folder}/quarantine")
    return write_table(counts.read_tag_counts(count_lines), f"{folder}/counts")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ``text_files`` table into numbered lines, tolerating mixed line endings and encoding errors."""
    return lines.explode_file_lines(load_table(spark, data_dir, "text_files"))


def read_photos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw dump into a typed table of all 23 fields, quarantining lines with too few fields."""
    dump = load_table(spark, data_dir, "photo_lines").select("line_id", "line")
    return load_photo_dump(dump, resolve_output_folder(spark, output, "read_photos"))


def read_tag_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored count lines into a typed table, quarantining malformed ones."""
    count_lines = load_table(spark, data_dir, "count_lines").select("line_id", "line")
    return load_count_lines(
        count_lines, resolve_output_folder(spark, output, "read_tag_counts")
    )


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed coordinates of raw dump lines whose longitude and latitude are both numeric."""
    dump = load_table(spark, data_dir, "photo_lines").select("line_id", "line")
    return photos.valid_coordinates(photos.read_photos(dump, ["longitude", "latitude"]))
