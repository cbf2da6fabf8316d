"""Bounding box tables: one box and stored centre point per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr

from tagatlas.sources.tables import BOX_SCHEMA, is_table

BOX_COORDINATES = (
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
    "centre_lon",
    "centre_lat",
)
# Comma-separated with a header. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class InvalidBoxesError(ValueError):
    """A box table has a missing value, a repeated ordinal or a repeated code."""


def load_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate bounding boxes from CSV or a ``.parquet`` table.

    Parquet may have several boxes per code, as corrected tables do; in CSV a duplicate code is an error.
    """
    reader = spark.read.schema(BOX_SCHEMA)
    if is_table(path):
        boxes = reader.parquet(path)
    else:
        boxes = reader.options(
            **CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
        ).csv(path)
    validate_boxes(boxes, unique_codes=not is_table(path))
    return boxes


def build_maidenhead_boxes(spark: SparkSession) -> DataFrame:
    """Build a country-independent box table of the 324 Maidenhead fields, each 20 degrees wide and 10 high.

    A code's first letter (A to R) increases eastwards from the antimeridian, its second northwards from the south pole.
    """
    return spark.range(18 * 18, numPartitions=1).selectExpr(
        "id AS ordinal",
        "char(ascii('A') + id DIV 18) || char(ascii('A') + id % 18) AS country",
        "id DIV 18 * 20D - 180 AS min_lon",
        "id % 18 * 10D - 90 AS min_lat",
        "min_lon + 20 AS max_lon",
        "min_lat + 10 AS max_lat",
        "min_lon + 10 AS centre_lon",
        "min_lat + 5 AS centre_lat",
    )


def validate_boxes(boxes: DataFrame, unique_codes: bool = True) -> None:
    """Raise :class:`InvalidBoxesError` on null or non-finite values, duplicate ordinals or, optionally, duplicate codes."""
    finite_condition = " AND ".join(
        f"abs({name}) < double('Infinity')" for name in BOX_COORDINATES
    )
    is_complete = expr(
        f"(ordinal IS NOT NULL AND country IS NOT NULL AND {finite_condition}) IS TRUE"
    )
    checks = [
        count_if(~is_complete).alias("boxes with a missing value"),
        (count("ordinal") - count_distinct("ordinal")).alias("repeated ordinals"),
    ]
    if unique_codes:
        checks.append(
            (count("country") - count_distinct("country")).alias("repeated codes")
        )
    violation_counts = boxes.agg(*checks).first()
    if errors := [
        f"{check}: {n}" for check, n in violation_counts.asDict().items() if n
    ]:
        raise InvalidBoxesError("; ".join(errors))
