"""Fixtures that make small corpora span multiple partitions and Arrow batches, as large ones do."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tagatlas.session import session_settings


@pytest.fixture
def small_batches(spark: SparkSession, many_partitions: None) -> Iterator[None]:
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        yield
