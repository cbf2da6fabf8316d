"""Streaming sessionization of uploads that handles late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    some,
)

from tagatlas.functions.tags import tag_array_size
from tagatlas.storage.keyed_table import hash_bucket_expr
from tagatlas.storage.scratch import materialized, resolve_output_folder
from tagatlas.streaming.feeds import replay_table
from tagatlas.streaming.runner import StreamJob

SESSION_GAP_MINUTES = 30


def aggregate_upload_bursts(
    uploads: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each user's uploads into tumbling windows of ``gap_minutes``, which never span two sessions.

    This bounds the rows to sort per user by the time range rather than by upload volume.
    """
    interval = expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', date_uploaded) DIV {gap_minutes}"
    )
    return (
        uploads.groupBy("user_nsid", interval.alias("interval"))
        .agg(
            F.min("date_uploaded").alias("first_upload"),
            F.max("date_uploaded").alias("last_upload"),
            count("*").alias("records"),
            F.sum("occurrences").alias("occurrences"),
        )
        .drop("interval")
    )


def merge_sessions(
    sessions: DataFrame, bursts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the sessions that the bursts create, extend or merge, with the ``old_starts`` of those they replace."""
    gap = expr(f"INTERVAL {gap_minutes} MINUTES")
    cutoffs = bursts.groupBy(col("user_nsid").alias("owner")).agg(
        (F.min("first_upload") - gap).alias("since")
    )
    candidates = sessions.join(
        cutoffs, expr("user_nsid = owner AND last_upload >= since"), "left_semi"
    )
    spans = candidates.withColumn("old_start", col("first_upload")).unionByName(
        bursts, allowMissingColumns=True
    )

    window = Window.partitionBy("user_nsid").orderBy("first_upload")
    is_start = (
        col("first_upload")
        > F.max("last_upload").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    return (
        spans.withColumn("opens", is_start)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("user_nsid", "session")
        .agg(
            F.min("first_upload").alias("first_upload"),
            F.max("last_upload").alias("last_upload"),
            F.sum("records").alias("records"),
            F.sum("occurrences").alias("occurrences"),
            collect_list("old_start").alias("old_starts"),
            some(col("old_start").isNull()).alias("has_burst"),
        )
        .filter("has_burst")
        .drop("session", "has_burst")
    )


class UploadSessions(StreamJob):
    """Sessionize a stream of photos per user. A session ends after more than ``gap_minutes`` of inactivity.

    The stored table serves as the state. Spark's built-in session windows would either drop late rows or
    write out every session after every batch.
    """

    schema = (
        "user_nsid string, first_upload timestamp_ntz, last_upload timestamp_ntz,"
        " records bigint, occurrences bigint"
    )
    # The timestamp comes first so that files are sorted by it and scans can skip older data.
    key = ("first_upload", "user_nsid")

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes

    def layout(self) -> str:
        return hash_bucket_expr(self.spark, "user_nsid")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(col("date_uploaded").isNotNull())
        return valid_df.select(
            "user_nsid",
            "date_uploaded",
            tag_array_size(col("user_tags")).alias("occurrences"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the updated sessions and delete the old keys of those whose start time changed."""
        with (
            materialized(
                aggregate_upload_bursts(batch_df, self.gap_minutes), self.spark
            ) as bursts,
            materialized(
                merge_sessions(self._in_reach(bursts), bursts, self.gap_minutes),
                self.spark,
            ) as updates,
        ):
            stale_start = explode(
                array_remove("old_starts", col("first_upload"))
            ).alias("first_upload")
            self.table.update(
                updates.drop("old_starts"),
                deleted=updates.select("user_nsid", stale_start),
            )

    def _in_reach(self, bursts: DataFrame) -> DataFrame:
        """Read the sessions in the affected buckets that end no earlier than one gap before the batch starts."""
        (earliest_upload,) = bursts.agg(F.min("first_upload").cast("string")).first()
        cutoff = lit(earliest_upload).cast("timestamp_ntz") - expr(
            f"INTERVAL {self.gap_minutes} MINUTES"
        )
        return self.table.read_around(bursts).filter(col("last_upload") >= cutoff)


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ``photos`` as a stream and sessionize each user's uploads to detect bulk uploads."""
    folder = resolve_output_folder(spark, output, "stream_upload_sessions")
    uploads = replay_table(
        spark, data_dir, "photos", ["user_nsid", "date_uploaded", "user_tags"], folder
    )
    return UploadSessions(spark, folder).catch_up(uploads)
