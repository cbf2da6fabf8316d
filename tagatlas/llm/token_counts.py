"""Store a corpus as segments of token ids and compute exact token counts for its training split.

A segment is a batch of documents encoded with its own dictionary. It sends one count request per distinct
token, so even the most frequent token reaches its counting task only once per segment, and the
vocabulary is never collected in one place. Tokens are identified by a 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tagatlas.llm.arrays import mix64
from tagatlas.llm.batches import (
    Columns,
    arrow_schema,
    to_list_array,
    map_slices,
    materialize_with_cleanup,
)
from tagatlas.llm.exchange import (
    PACKED_BUCKET_SCHEMA,
    choose_bucket_count,
    assign_buckets,
    map_buckets,
    pack_records,
    build_records,
    unpack_records,
)
from tagatlas.llm.words import Words

SEGMENT_BYTES = 8 << 20
# Words are grouped by a hash of their last two bytes. The end-of-text token has its own group.
NUM_SPELLING_GROUPS = 255
END_HASH, END_GROUP = 0, NUM_SPELLING_GROUPS

SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, n_terms bigint,"
    " tokens binary, hashes binary, groups binary, uses binary"
)
# Element dtypes of a segment's packed columns. All except ``tokens`` have one element per dictionary entry.
_PACKED_DTYPES = {"tokens": "<i4", "hashes": "<i8", "groups": "u1", "uses": "<i4"}
_REQUEST_DTYPE = np.dtype(
    [
        ("hash", "<i8"),
        ("group", "u1"),
        ("term", "<i4"),
        ("uses", "<i4"),
        ("segment", "<i8"),
    ]
)
_REPLY_DTYPE = np.dtype([("term", "<i4"), ("count", "<i8")])
_REPLY_SCHEMA = "segment bigint, replies binary"
_SUMMARY_SCHEMA = "leaders array<struct<hash: bigint, group: int, count: bigint>>, tokens array<bigint>, types array<bigint>"


@dataclass(frozen=True)
class Segment:
    """One row of a segment table, with its columns exposed as NumPy arrays."""

    rows: pa.RecordBatch | pa.Table
    row: int

    def __getitem__(self, name: str) -> np.ndarray:
        value = self.rows[name][self.row]
        if name not in _PACKED_DTYPES:
            return value.values.to_numpy(zero_copy_only=False)
        dtype = np.dtype(_PACKED_DTYPES[name])
        byte_planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(
            dtype.itemsize, -1
        )
        return np.stack(list(byte_planes), axis=1).view(dtype).ravel()


def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    return (Segment(batch, row) for batch in batches for row in range(len(batch)))


def store_segments(texts: DataFrame) -> DataFrame:
    """Encode ``doc_id``, ``held_out`` and ``text`` into a materialized table with one row per ``segment`` id."""

    def encode_segment(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], lower=True)
        encoded = pc.dictionary_encode(
            np.insert(words.hashes().view(np.int64), words.first[1:], END_HASH)
        )
        tokens = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        lengths = words.counts + 1
        penultimate_byte = words.data[np.maximum(words.ends - 2, words.starts)]
        suffix = penultimate_byte.astype(np.uint16) << 8 | words.data[words.ends - 1]
        suffix_to_group = (
            mix64(np.arange(1 << 16, dtype=np.uint64)) % NUM_SPELLING_GROUPS
        ).astype(np.uint8)
        groups = np.empty(len(hashes), np.uint8)
        groups[tokens] = np.insert(suffix_to_group[suffix], words.first[1:], END_GROUP)
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
        )
        train_counts = np.bincount(tokens[train_mask], minlength=len(hashes))
        doc_columns = [
            to_list_array(column, [0, len(batch)])
            for column in (batch["doc_id"], batch["held_out"], lengths)
        ]
        packed = zip(
            (tokens, hashes, groups, train_counts), _PACKED_DTYPES.values(), strict=True
        )
        return [
            *doc_columns,
            [len(hashes)],
            *([_shuffle_bytes(values.astype(dtype))] for values, dtype in packed),
        ]

    segments = map_slices(texts, encode_segment, SEGMENT_SCHEMA, SEGMENT_BYTES)
    return materialize_with_cleanup(
        segments.withColumn("segment", monotonically_increasing_id())
    )


def count_tokens(segments: DataFrame, n_leaders: int) -> DataFrame:
    """Count the training tokens and return a materialized table with two kinds of rows.

    Rows with a ``segment`` hold ``replies`` for :func:`unpack_term_counts`. The others each summarise one
    hash bucket: its most frequent words (``leaders``) and its ``tokens`` and ``types`` counts per spelling group.
    """
    n_terms = segments.agg(F.sum("n_terms")).first()[0] or 0
    n_buckets = choose_bucket_count(
        segments.sparkSession, n_terms * _REQUEST_DTYPE.itemsize
    )
    bucket_schema, reply_schema, summary_schema = map(
        arrow_schema, (PACKED_BUCKET_SCHEMA, _REPLY_SCHEMA, _SUMMARY_SCHEMA)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            hashes = segment["hashes"]
            segment_id = segment.rows["segment"][segment.row].as_py()
            requests = build_records(
                _REQUEST_DTYPE,
                hashes,
                segment["groups"],
                np.arange(len(hashes)),
                segment["uses"],
                segment_id,
            )
            yield pa.record_batch(
                pack_records(assign_buckets(hashes, n_buckets), requests),
                schema=bucket_schema,
            )

    def aggregate_bucket(bucket: pa.Table) -> Columns:
        requests = unpack_records(bucket["records"], _REQUEST_DTYPE)
        words, segment_ids = (
            pc.dictionary_encode(np.ascontiguousarray(requests[name]))
            for name in ("hash", "segment")
        )
        word_idx = words.indices.to_numpy()
        hashes = words.dictionary.to_numpy()
        counts = np.bincount(word_idx, requests["uses"]).astype(np.int64)
        segment_idx, replies = pack_records(
            segment_ids.indices.to_numpy(),
            build_records(_REPLY_DTYPE, requests["term"], counts[word_idx]),
        )

        groups = np.empty(len(hashes), np.uint8)
        groups[word_idx] = requests["group"]
        min_count = max(1, np.sort(counts)[-n_leaders - 1 :][0])
        top_idx = np.flatnonzero((counts >= min_count) & (groups != END_GROUP))
        top_idx = top_idx[np.lexsort((hashes[top_idx], -counts[top_idx]))[:n_leaders]]
        top_words = list(
            zip(
                hashes[top_idx].tolist(),
                groups[top_idx].tolist(),
                counts[top_idx].tolist(),
                strict=True,
            )
        )
        n_tokens, n_types = (
            np.bincount(groups, weights, END_GROUP + 1).astype(np.int64)
            for weights in (counts, counts > 0)
        )
        tables = [
            pa.table(
                [segment_ids.dictionary.take(segment_idx), replies], schema=reply_schema
            ),
            pa.table([[top_words], [n_tokens], [n_types]], schema=summary_schema),
        ]
        return pa.concat_tables(tables, promote_options="default").columns

    packed_requests = segments.select("segment", "hashes", "groups", "uses").mapInArrow(
        build_requests, PACKED_BUCKET_SCHEMA
    )
    return materialize_with_cleanup(
        map_buckets(
            packed_requests, aggregate_bucket, f"{_REPLY_SCHEMA}, {_SUMMARY_SCHEMA}"
        )
    )


def unpack_term_counts(replies: pa.ChunkedArray) -> np.ndarray:
    """Return the training count of each term in a segment's dictionary, given all replies for that segment."""
    records = unpack_records(replies, _REPLY_DTYPE)
    counts = np.empty(len(records), np.int64)
    counts[records["term"]] = records["count"]
    return counts


def _shuffle_bytes(values: np.ndarray) -> bytes:
    """Transpose values into byte planes, so that the zero high bytes of small integers compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()
