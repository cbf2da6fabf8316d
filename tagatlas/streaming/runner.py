"""Write a stream to keyed tables with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagatlas.session import session_settings
from tagatlas.storage.keyed_table import KeyedTable, hash_bucket_expr

# State never expires in these streams, so keep it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Base class for streaming jobs that maintain a keyed table. The table and the checkpoint share a folder.

    Batch n is committed as table version n, which makes writes idempotent. If a run stops after writing a
    version but before Spark commits the batch, the next run replays it, finds the version and skips the write.
    Subclasses set the table's ``schema`` and ``key``, and implement :meth:`changes`.
    """

    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.key, self.layout()
        )

    def layout(self) -> str:
        """Return the table's bucketing expression. A batch reads and compacts only the buckets it affects."""
        return hash_bucket_expr(self.spark, *self.key)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose updated rows are passed to :meth:`apply` for each batch."""
        raise NotImplementedError

    def apply(self, batch_df: DataFrame) -> None:
        """Commit exactly one table version. The default implementation upserts the batch by key."""
        self.table.update(batch_df)

    def result(self) -> DataFrame:
        """Return the table's rows as of the last committed batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query: indefinitely with an interval such as ``"1 minute"``, else until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
        )
        # Spark cannot coalesce a stream's small shuffle partitions later, so 200 is a poor default.
        defaults = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        with session_settings(self.spark, missing_settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        next_version = self.table.next_number()
        if batch_id == next_version:
            self.apply(batch_df)
        elif batch_id == next_version - 1:
            # The batch is already written, but Spark only updates the state store when it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.folder}: the checkpoint is at batch {batch_id} but the table at {next_version}"
            )
