"""Running counts over streams. There is no watermark, so state never expires and late rows are never dropped."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagatlas.operators.boxes import assign_country
from tagatlas.operators.tags import count_tags, tag_occurrences
from tagatlas.operators.words import (
    BLANK_LINE_TOKEN,
    get_blank_line_count,
    count_words_and_blanks,
)
from tagatlas.plans.inputs import extract_located_tags
from tagatlas.sources.photos import GEOTAG_FIELDS
from tagatlas.sources.tables import TAG_COUNT_SCHEMA, load_table
from tagatlas.storage.scratch import resolve_output_folder
from tagatlas.streaming.feeds import replay_lines, replay_table
from tagatlas.streaming.runner import StreamJob

logger = logging.getLogger(__name__)


class WordCounts(StreamJob):
    """Count words and blank lines in a stream with a ``line`` column."""

    schema = "word string, cnt bigint"
    key = ("word",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return count_words_and_blanks(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(batch_df)
        logger.info("Blank lines so far: %d", self.empty_lines())

    def result(self) -> DataFrame:
        return self.table.read().filter(col("word") != BLANK_LINE_TOKEN)

    def empty_lines(self) -> int:
        """Return the number of blank lines as of the last committed batch."""
        lookup_key = self.spark.range(0, 1, numPartitions=1).select(
            lit(BLANK_LINE_TOKEN).alias("word")
        )
        return get_blank_line_count(self.table.read_around(lookup_key))


class TagCounts(StreamJob):
    """Count occurrences per country and tag in a stream with ``country`` and ``tag`` columns."""

    schema = TAG_COUNT_SCHEMA
    key = ("country", "tag")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return count_tags(stream_df, "country")


class DistinctPhotoCounts(TagCounts):
    """Count distinct photos per country and tag in a stream where duplicates may arrive arbitrarily far apart."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate occurrences in the state store and count them, so a batch reads no stored table.

        Each task deduplicates locally first to avoid skew. Otherwise every copy of a heavily duplicated
        record would be shuffled to the same task.
        """
        occurrences = _deduplicate_within_batches(
            stream_df.select("photo_id", "country", "tag")
        )
        return count_tags(occurrences.dropDuplicates(), "country")

    def result(self) -> DataFrame:
        return self.table.read().withColumnRenamed("cnt", "distinct_photos")


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, with no shuffle, no state and bounded memory.

    Streaming ``dropDuplicates`` has no such map-side step and shuffles every duplicate.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the corpus as a stream and maintain running counts of words and blank lines."""
    folder = resolve_output_folder(spark, output, "stream_word_count")
    lines = replay_table(spark, data_dir, "corpus_lines", ["line"], folder)
    return WordCounts(spark, folder).catch_up(lines)


def stream_tag_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw dump as a stream of text files and maintain exact tag counts per country."""
    folder = resolve_output_folder(spark, output, "stream_tag_counts")
    lines = replay_lines(load_table(spark, data_dir, "photo_lines"), folder)
    return TagCounts(spark, folder).catch_up(
        extract_located_tags(lines, load_table(spark, data_dir, "country_boxes"))
    )


def stream_unique_tag_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ``photos`` as a stream and count distinct photos per country and tag."""
    folder = resolve_output_folder(spark, output, "stream_unique_tag_counts")
    photos = replay_table(
        spark, data_dir, "photos", ["photo_id", *GEOTAG_FIELDS], folder
    )
    photos_with_country = assign_country(
        photos, load_table(spark, data_dir, "country_boxes")
    )
    return DistinctPhotoCounts(spark, folder).catch_up(
        tag_occurrences(photos_with_country)
    )
