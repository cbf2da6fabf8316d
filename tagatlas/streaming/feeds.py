"""Streaming sources: text files in a landing folder, and replays of stored tables."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tagatlas.sources.lines import select_text_lines
from tagatlas.sources.tables import load_table, table_path
from tagatlas.storage import files

REPLAY_BATCHES = 3
# By default Spark silently skips files that are more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files that arrive in a folder or its subfolders."""
    return select_text_lines(
        _file_reader(spark, files_per_batch).text(folder, recursiveFileLookup=True)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str], folder: str
) -> DataFrame:
    """Replay the selected columns of a table in several micro-batches, to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into files under ``folder``.
    """
    df = load_table(spark, data_dir, name).select(*columns)
    source_path = table_path(data_dir, name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        source_path = _write_replay_files(df, folder, "parquet")
    files_per_batch = _files_per_batch(
        spark.read.schema(df.schema).parquet(source_path)
    )
    return _file_reader(spark, files_per_batch).schema(df.schema).parquet(source_path)


def replay_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write a table of lines as text files and stream them in several micro-batches."""
    path = _write_replay_files(lines.select("line"), folder, "text")
    return stream_text_files(
        lines.sparkSession, path, _files_per_batch(lines.sparkSession.read.text(path))
    )


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def _files_per_batch(df: DataFrame) -> int:
    return max(1, round(len(df.inputFiles()) / REPLAY_BATCHES))


def _write_replay_files(df: DataFrame, folder: str, file_format: str) -> str:
    """Split ``df`` into files without a shuffle, so each micro-batch has the parallelism of a full scan.

    Complete output from a previous run is reused, because the stream's checkpoint references its files.
    """
    spark = df.sparkSession
    if not files.list_complete_folders(spark, folder, "feed-"):
        n_files = REPLAY_BATCHES * max(1, df.rdd.getNumPartitions())
        path = f"{folder}/feed-{uuid.uuid4().hex}"
        df.write.save(
            path, file_format, maxRecordsPerFile=math.ceil(df.count() / n_files)
        )
        files.mark_complete(spark, path)
    return files.list_complete_folders(spark, folder, "feed-")[0]
