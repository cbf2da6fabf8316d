"""Schemas and loaders for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, line string"
TAG_COUNT_SCHEMA = "country string, tag string, cnt bigint"
BOX_SCHEMA = (
    "ordinal bigint, country string, min_lon double, min_lat double, max_lon double, max_lat double,"
    " centre_lon double, centre_lat double"
)
# Photo field names and types, in the order they appear in a raw line.
PHOTO_FIELDS = {
    "photo_id": "bigint",
    "user_nsid": "string",
    "user_nickname": "string",
    "date_taken": "timestamp_ntz",
    "date_uploaded": "timestamp_ntz",
    "capture_device": "string",
    "title": "string",
    "description": "string",
    "user_tags": "string",
    "machine_tags": "string",
    "longitude": "double",
    "latitude": "double",
    "accuracy": "int",
    "page_url": "string",
    "download_url": "string",
    "license_name": "string",
    "license_url": "string",
    "server_id": "bigint",
    "farm_id": "bigint",
    "secret": "string",
    "secret_original": "string",
    "extension": "string",
    "marker": "int",
}
PHOTO_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in PHOTO_FIELDS.items()
)

SCHEMAS = {
    "photos": PHOTO_SCHEMA,
    "photo_lines": LINE_SCHEMA,
    "count_lines": LINE_SCHEMA,
    "corpus_lines": LINE_SCHEMA,
    "text_files": "file_id bigint, file_name string, content binary",
    "tag_tallies": f"batch_id bigint, {TAG_COUNT_SCHEMA}",
    "country_boxes": BOX_SCHEMA,
    "box_fixes": BOX_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def is_table(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than text."""
    return path.rstrip("/").endswith(".parquet")


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
