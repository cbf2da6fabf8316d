"""Shuffle small fixed-size records as packed binary rows.

A corpus has one record per word, and the overhead of a Spark row would far exceed the size of the
record itself. Each task therefore packs its records into one row per hash bucket before the shuffle.
The bucket count scales with the record count so that every bucket fits in a single task's memory.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagatlas.llm.arrays import mix64, run_offsets, stable_argsort
from tagatlas.llm.batches import Columns, map_groups
from tagatlas.llm.words import to_binary_array, to_byte_buffer
from tagatlas.session import get_shuffle_partitions

PACKED_BUCKET_SCHEMA = "bucket bigint, records binary"
BUCKET_BYTES = 16 << 20


def choose_bucket_count(spark: SparkSession, total_bytes: float) -> int:
    """Return a bucket count that bounds the bucket size and is at least the number of shuffle partitions."""
    return max(get_shuffle_partitions(spark), int(total_bytes // BUCKET_BYTES) + 1)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its upper 32 bits."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def load_balancing_hashes(ids: np.ndarray) -> np.ndarray:
    """Return salted hashes for records that can go to any bucket. Runs of one id share a hash in chunks of 1,024."""
    return mix64((ids + (np.arange(len(ids)) >> 10)).view(np.uint64))


def build_records(record_dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. Any column but the first may be a scalar."""
    records = np.empty(len(columns[0]), record_dtype)
    for name, column in zip(record_dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack_records(bucket_ids: np.ndarray, records: np.ndarray) -> Columns:
    """Pack records into one binary row per non-empty bucket, preserving their order within each bucket."""
    order = stable_argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[order])
    return [
        bucket_ids[order[offsets[:-1]]],
        to_binary_array(records.take(order), offsets),
    ]


def unpack_records(
    packed_records: pa.ChunkedArray, record_dtype: np.dtype
) -> np.ndarray:
    """Unpack a column of packed records into a single structured array."""
    return to_byte_buffer(packed_records.combine_chunks())[0].view(record_dtype)


def map_buckets(
    packed_df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group packed rows by bucket and apply ``func`` to each group to produce the columns of ``schema``."""
    return map_groups(packed_df, ["bucket"], func, schema)
