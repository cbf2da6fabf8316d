"""A Parquet table partitioned by month, where each partition can be replaced independently."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tagatlas.sinks.tables import write_partitioned
from tagatlas.storage import files


class MonthlyTable:
    """A table stored under ``root/month_start=<date>/revision=<n>``.

    Replacing a month adds a revision to its partition, and readers use each month's latest complete revision.
    Unlike a partition overwrite, this never exposes a partial write and can replace a month with no rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema

    def create(self, df: DataFrame) -> None:
        """Write the initial revision of all months. The root folder must not exist yet."""
        write_partitioned(
            df.withColumn("revision", lit(0)), self.root, "month_start", "revision"
        )

    def replace_month(self, month: datetime.date, df: DataFrame) -> None:
        """Replace the partition containing the date ``month`` with that month's rows from ``df``."""
        month_start = month.replace(day=1)
        partition_path = f"{self.root}/month_start={month_start}"
        revisions = [
            _parse_revision(name)
            for name in files.names_in(self.spark, partition_path, "revision=")
        ]
        month_df = df.filter(col("month_start") == month_start).drop("month_start")
        revision_path = f"{partition_path}/revision={max(revisions, default=0) + 1}"
        month_df.write.parquet(revision_path)
        files.mark_complete(self.spark, revision_path)

    def read(self) -> DataFrame:
        """Read the latest complete revision of every month."""
        latest_revisions = []
        for name in files.names_in(self.spark, self.root, "month_start="):
            if revision_paths := files.list_complete_folders(
                self.spark, f"{self.root}/{name}", "revision="
            ):
                month = datetime.date.fromisoformat(name.removeprefix("month_start="))
                latest_revisions.append(
                    when(
                        col("month_start") == month,
                        max(map(_parse_revision, revision_paths)),
                    )
                )
        df = self.spark.read.schema(f"{self.schema}, revision int").parquet(self.root)
        columns = StructType.fromDDL(self.schema).names
        return df.filter(col("revision") == coalesce(*latest_revisions, lit(0))).select(
            columns
        )


def _parse_revision(path: str) -> int:
    return int(path.rpartition("revision=")[2])
