"""Parquet writers."""

from pyspark.sql import DataFrame

from tagatlas.session import session_settings

# Opening files dominates write time, so even small outputs benefit from running across multiple tasks.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet with its current partitioning and sort order, and return a scan of the output."""
    df.write.parquet(path)
    return read_back(df, path)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` to Parquet partitioned by the given columns, including null values.

    Rebalancing writes one file per small partition and splits large partitions across tasks as needed.
    """
    with session_settings(df.sparkSession, _SMALL_WRITE_SETTINGS):
        df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the directory that ``df`` was written to, preserving its schema and column order."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
