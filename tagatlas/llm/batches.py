"""Row keys for documents, and helpers for processing documents in size-bounded Arrow batches (slices)."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagatlas.llm.arrays import split_by_size
from tagatlas.session import session_settings
from tagatlas.storage.scratch import materialize

# Target amount of text per slice. A single text larger than this is never split.
SLICE_BYTES = 2 << 20
# Fixed cost added to each row's text size, so that slices of very short texts also stay small.
ROW_OVERHEAD_BYTES = 256

# Ids can be null or duplicated, so results are joined back to rows on a composite key of id and text hash.
ROW_KEY = ["row_id", "text_hash"]
ROW_KEY_SCHEMA = "row_id bigint, text_hash bigint"
ROW_KEY_FIELDS = [("row_id", "<i8"), ("text_hash", "<i8")]
_NULL_ID_SENTINEL = (1 << 63) - 1

# The JVM and Python hold several off-heap copies of each Arrow batch, so cap batches below the slice size.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1792k"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = Sequence[pa.Array | np.ndarray | list]


def row_key_columns(docs: DataFrame) -> list[Column]:
    """Return the row key columns for a DataFrame with ``doc_id`` and ``text``. Null ids sort last."""
    return [
        coalesce(docs["doc_id"].cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("row_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    ]


def clean_text(text: Column) -> Column:
    """Sanitize text for the operators: null becomes an empty string and invalid UTF-8 bytes become U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Not restored, because evaluation is lazy."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the row key, ``text`` and ``extra_cols``. Other columns are dropped to avoid name clashes."""
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = docs["doc_id"].cast("bigint").alias("doc_id")
    text = clean_text(docs["text"]).alias("text")
    return docs.select(doc_id, *row_key_columns(docs), text, *extra_cols)


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and the full row as the struct ``row``, for joining with an operator's result."""
    return docs.select(*row_key_columns(docs), struct("*").alias("row"))


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a scratch table and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def text_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the row ranges that split ``texts`` into slices. The array must not contain nulls."""
    return split_by_size(_row_sizes(texts), slice_bytes)


def rebatch_texts(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch into slices by the size of the ``text`` column, splitting large batches and coalescing small ones."""
    pending, remaining_bytes = [], slice_bytes
    for batch in batches:
        sizes = _row_sizes(batch["text"])
        for start, stop in split_by_size(sizes, slice_bytes):
            if pending and sizes[start:stop].sum() > remaining_bytes:
                combined = pa.concat_batches(pending)
                pending = []
                remaining_bytes = slice_bytes
                yield combined
                # Arrow's pool retains freed memory; release it so numpy can use it for the next slice.
                pa.default_memory_pool().release_unused()
            pending.append(batch[start:stop])
            remaining_bytes -= sizes[start:stop].sum()
    if pending:
        yield pa.concat_batches(pending)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column, producing the columns of ``schema``."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_texts(batches, slice_bytes):
            yield pa.record_batch(list(func(batch)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, producing the columns of ``schema``. The caller must bound the group size."""
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=output_schema), schema
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def _row_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
