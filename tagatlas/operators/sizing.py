"""Partition sizing based on expected row count rather than input bytes."""

import math

from pyspark.sql import DataFrame

TASK_ROWS_CONFIG_KEY = "spark.tagatlas.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def repartition_by_row_count(
    df: DataFrame, expected_rows: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for a downstream step that holds ``expected_rows`` rows in total.

    Adaptive query execution coalesces partitions by compressed size, and cannot tell that a step multiplies its
    rows or builds a hash table from them. Set the target rows per task with ``spark.tagatlas.taskRows``.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(
        expected_rows
        / int(spark.conf.get(TASK_ROWS_CONFIG_KEY, str(DEFAULT_TASK_ROWS)))
    )
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )
