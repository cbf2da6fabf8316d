"""Streaming top-K leaderboards. Each one is replaced in full, so tags that leave the top K are removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tagatlas.operators.boxes import assign_country
from tagatlas.operators.ranking import DEFAULT_K, top_k_per_group
from tagatlas.operators.tags import count_tags, merge_counts, tag_occurrences
from tagatlas.sources.photos import GEOTAG_FIELDS
from tagatlas.sources.tables import load_table
from tagatlas.storage.count_table import open_count_table
from tagatlas.storage.keyed_table import BUCKET_COLUMN
from tagatlas.storage.scratch import materialized, resolve_output_folder
from tagatlas.streaming.feeds import replay_table
from tagatlas.streaming.runner import StreamJob

# Windows that start in the same 13-week period share a bucket.
BUCKET_DAYS = 91


class TopTagLeaderboard(StreamJob):
    """Maintain the top tags per country from a stream of partial counts that may include negative corrections.

    The state store provides updated totals for the tags in a batch, which are ranked with the previous top K.
    Any other tag can enter the top K only if the total of a top-K tag decreased. The state store cannot be
    scanned, so for that case totals are also written to a table bucketed by country, and only the affected
    countries' buckets are read.
    """

    schema = "country string, rnk bigint, tag string, cnt bigint"
    key = ("country",)

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K) -> None:
        super().__init__(spark, folder)
        self.k = k
        self.totals = open_count_table(spark, f"{folder}/totals", self.layout())

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return merge_counts(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        with materialized(batch_df, self.spark) as updates:
            # The totals table is one version ahead if a previous run stopped between the two writes.
            if self.totals.next_number() == self.table.next_number():
                self.totals.update(updates)
            top_k = self.table.read_around(updates).join(
                updates.select("country").distinct(), "country", "left_semi"
            )
            joined = top_k.join(
                updates.withColumnRenamed("cnt", "new_cnt"), self.totals.key, "left"
            )
            with materialized(
                joined.filter("new_cnt < cnt").select("country").distinct(), self.spark
            ) as to_recompute:
                unchanged = joined.filter("new_cnt IS NULL").select(updates.columns)
                candidates = updates.unionByName(unchanged).join(
                    to_recompute, "country", "left_anti"
                )
                full_totals = self.totals.read_around(to_recompute).join(
                    to_recompute, "country", "left_semi"
                )
                self.table.update(
                    top_k_per_group(
                        candidates.unionByName(full_totals), self.key, self.k
                    )
                )


class TrendingLeaderboard(StreamJob):
    """Maintain the top tags per country over four-week sliding windows of upload time, starting every Monday.

    There is no watermark, so a row updates its four windows however late it arrives. Counts only increase,
    so a window's new top K comes from its previous top K and the top K of the tags updated by the batch.
    A bucket holds at most K rows per week and country regardless of the number of photos, so each affected
    bucket is ranked and rewritten in full by a single task.
    """

    schema = "window_start date, country string, rnk bigint, tag string, cnt bigint"
    key = ("window_start", "country")

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K) -> None:
        super().__init__(spark, folder)
        self.k = k

    def layout(self) -> str:
        """Bucket by window start, so a batch of recent uploads does not rewrite older buckets."""
        return f"unix_date(window_start) DIV {BUCKET_DAYS}"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Windows align to 1970-01-01, a Thursday, so a four-day offset makes them start on Mondays.
        window = F.window("date_uploaded", "28 days", "7 days", startTime="4 days")
        windowed = stream_df.select(
            window["start"].cast("date").alias("window_start"), "country", "tag"
        )
        return count_tags(windowed, *self.key)

    def apply(self, batch_df: DataFrame) -> None:
        with materialized(batch_df, self.spark) as updates:
            batch_top_k = top_k_per_group(updates, self.key, self.k)
            candidates = self.table.by_bucket(
                self.table.read_around(updates).unionByName(batch_top_k).drop("rnk")
            )
            group_columns = [BUCKET_COLUMN, *self.key]
            # Deduplicate tags that are in both the stored and the batch top K; the higher count is the latest.
            counts = top_k_per_group(
                candidates, [*group_columns, "tag"], 1, [desc("cnt")]
            )
            self.table.update(
                top_k_per_group(counts, group_columns, self.k), whole_buckets=True
            )


def stream_top_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ``tag_tallies`` as a stream and maintain the top ten tags per country."""
    folder = resolve_output_folder(spark, output, "stream_top_tags")
    partial_counts = replay_table(
        spark, data_dir, "tag_tallies", ["country", "tag", "cnt"], folder
    )
    return TopTagLeaderboard(spark, folder).catch_up(partial_counts)


def stream_tag_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ``photos`` as a stream and maintain the top ten tags per country over four-week sliding windows."""
    folder = resolve_output_folder(spark, output, "stream_tag_windows")
    photos = replay_table(
        spark, data_dir, "photos", ["date_uploaded", *GEOTAG_FIELDS], folder
    )
    photos_with_country = assign_country(
        photos, load_table(spark, data_dir, "country_boxes")
    )
    return TrendingLeaderboard(spark, folder).catch_up(
        tag_occurrences(photos_with_country)
    )
