"""Keyed table of tag counts per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.sources.tables import TAG_COUNT_SCHEMA
from tagatlas.storage.keyed_table import KeyedTable


def open_count_table(
    spark: SparkSession, root: str, bucket_by: str | None = None
) -> KeyedTable:
    """Open the table at ``root`` that stores ``cnt`` keyed by ``country`` and ``tag``."""
    return KeyedTable(spark, root, TAG_COUNT_SCHEMA, ["country", "tag"], bucket_by)


def compute_updated_totals(table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Return the stored ``cnt`` plus the increments for each key in ``increments``.

    ``increments`` is read multiple times, so materialize it first. If it is small, the table is not shuffled.
    """
    existing_counts = table.read_around(increments).join(
        increments, table.key, "left_semi"
    )
    return (
        existing_counts.unionByName(increments)
        .groupBy(*table.key)
        .agg(F.sum("cnt").alias("cnt"))
    )
