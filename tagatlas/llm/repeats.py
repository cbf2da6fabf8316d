"""Shared helpers for the two passage deduplicators: finding duplicate fingerprints and removing spans from texts.

A span is a half-open range ``[start, end)`` of word positions in one document. It is flagged as
``later`` if the same words also occur earlier in the corpus, ordered by doc_id and then position.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length, struct

from tagatlas.llm.arrays import (
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from tagatlas.llm.batches import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    ROW_KEY_SCHEMA,
    Columns,
    list_lengths,
    to_list_array,
    map_slices,
)
from tagatlas.llm.exchange import (
    PACKED_BUCKET_SCHEMA,
    assign_buckets,
    map_buckets,
    pack_records,
    build_records,
    load_balancing_hashes,
    unpack_records,
)
from tagatlas.llm.words import Words, to_binary_array

# Occurrence states: no duplicate found yet, has a duplicate, or has an earlier duplicate.
ALONE, REPEATED, LATER = 0, 1, 2
# A word span with the high and low halves of its fingerprint.
OCCURRENCE_DTYPE = np.dtype(
    [
        *ROW_KEY_FIELDS,
        ("start", "<i4"),
        ("width", "<u2"),
        ("state", "<u2"),
        ("high", "<u8"),
        ("low", "<u8"),
    ]
)
# Low estimate of the bytes per word, including its separator. Used to size the buckets.
BYTES_PER_WORD = 5
SPAN_DTYPE = np.dtype(
    [*ROW_KEY_FIELDS, ("start", "<i4"), ("end", "<i4"), ("later", "?")]
)
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int, later boolean"
CLEANED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_repeated bigint, n_removed bigint,"
    " repeats array<struct<start: int, end: int>>, text string"
)


def estimate_word_count(texts: DataFrame) -> float:
    """Estimate the total word count from the size of the texts in bytes, erring on the high side."""
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / BYTES_PER_WORD


def sort_for_shuffle(texts: DataFrame) -> DataFrame:
    """Sort keyed texts within partitions so that slicing them for a shuffle is deterministic.

    A record's target bucket depends on the other texts in its slice. Sorting ensures that a task retried
    after an executor loss produces the same slices, regardless of input row order.
    """
    return texts.drop("doc_id").sortWithinPartitions(*ROW_KEY)


def pack_occurrences(occurrences: np.ndarray, n_buckets: int) -> Columns:
    """Pack a slice's occurrences for :func:`find_duplicate_spans`.

    Duplicates within the slice are resolved map-side and excluded from further matching. This limits skew,
    since even the most frequent fingerprint reaches its bucket only once per slice.
    """
    occurrences = _mark_duplicates(occurrences)
    later_indices = np.flatnonzero(occurrences["state"] == LATER)
    occurrences["high"][later_indices] = load_balancing_hashes(
        occurrences["row_id"][later_indices]
    )
    occurrences["low"][later_indices] = 0
    return pack_records(assign_buckets(occurrences["high"], n_buckets), occurrences)


def find_duplicate_spans(packed_occurrences: DataFrame, n_buckets: int) -> DataFrame:
    """Return the spans (``SPAN_SCHEMA``) of all occurrences whose fingerprint appears more than once.

    Hash partitioning scatters a passage's occurrences across buckets, so they are shuffled again by document
    as packed records, and only expanded into rows after they have been merged.
    """

    def match_fingerprints(bucket: pa.Table) -> Columns:
        spans = occurrences_to_spans(
            _mark_duplicates(unpack_records(bucket["records"], OCCURRENCE_DTYPE))
        )
        return pack_records(
            assign_buckets(
                mix64((spans["row_id"] ^ spans["text_hash"]).view(np.uint64)), n_buckets
            ),
            spans,
        )

    def merge_bucket_spans(bucket: pa.Table) -> Columns:
        return spans_to_columns(
            merge_span_records(unpack_records(bucket["records"], SPAN_DTYPE))
        )

    return map_buckets(
        map_buckets(packed_occurrences, match_fingerprints, PACKED_BUCKET_SCHEMA),
        merge_bucket_spans,
        SPAN_SCHEMA,
    )


def occurrences_to_spans(occurrences: np.ndarray) -> np.ndarray:
    """Convert duplicated occurrences to ``SPAN_DTYPE`` records, merging adjacent or overlapping spans."""
    duplicates = occurrences.take(np.flatnonzero(occurrences["state"] != ALONE))
    key_columns = (duplicates[name] for name in ROW_KEY)
    start = duplicates["start"]
    return merge_span_records(
        build_records(
            SPAN_DTYPE,
            *key_columns,
            start,
            start + duplicates["width"],
            duplicates["state"] == LATER,
        )
    )


def merge_span_records(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping ``SPAN_DTYPE`` records that have the same row key and ``later`` flag."""
    runs = run_offsets(spans["row_id"], spans["text_hash"])
    key_columns = [spans[name][runs[:-1]] for name in ROW_KEY]
    key_order = np.lexsort(key_columns)
    key_rank = np.empty(len(runs) - 1, np.int64)
    key_rank[key_order] = np.cumsum(
        run_start_mask(*(column[key_order] for column in key_columns))
    )
    group_ids = 2 * np.repeat(key_rank, np.diff(runs)) + spans["later"]
    order = np.argsort(group_ids << 32 | spans["start"], kind="stable")
    first, end = merge_spans(
        group_ids[order], spans["start"][order], spans["end"][order]
    )
    merged = spans.take(order[first])
    merged["end"] = end
    return merged


def spans_to_columns(spans: np.ndarray) -> Columns:
    """Convert ``SPAN_DTYPE`` records to the columns of ``SPAN_SCHEMA``."""
    return [np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names]


def group_spans_by_row(spans: DataFrame) -> DataFrame:
    """Collect the distinct ``spans`` per row key. Each array holds at most a few spans per word of the text."""
    return spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end", "later")).alias("spans")
    )


def covered_word_mask(
    words: Words, spans: pa.Array, only_later: bool = False
) -> np.ndarray:
    """Return a mask of the words covered by a span, given one list of spans (or null) per text."""
    doc_offsets = words.first[parent_indices(list_lengths(spans))]
    start, end, later = (
        column.to_numpy(zero_copy_only=False) for column in spans.flatten().flatten()
    )
    selected = later if only_later else slice(None)
    start_counts, end_counts = (
        np.bincount((doc_offsets + bound)[selected], minlength=len(words.starts) + 1)
        for bound in (start, end)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def remove_spans(
    texts: DataFrame, spans: DataFrame, keep_first: bool, single_spaces: bool
) -> DataFrame:
    """Remove the spans from keyed texts, returning one ``CLEANED_SCHEMA`` row per text."""

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        is_repeated = covered_word_mask(words, batch["spans"])
        is_removed = (
            covered_word_mask(words, batch["spans"], only_later=True)
            if keep_first
            else is_repeated
        )
        return [
            batch["doc_id"],
            words.counts,
            segment_sums(is_repeated, words.first),
            segment_sums(is_removed, words.first),
            _maximal_runs(words, is_repeated),
            _rebuild_texts(words, ~is_removed, single_spaces),
        ]

    texts_with_spans = texts.join(group_spans_by_row(spans), ROW_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    return map_slices(texts_with_spans, clean_batch, CLEANED_SCHEMA)


def _mark_duplicates(occurrences: np.ndarray) -> np.ndarray:
    """Mark each duplicate fingerprint's first occurrence ``REPEATED`` and the rest ``LATER``. Ties for first are deduplicated."""
    occurrences = occurrences.copy()
    order = np.flatnonzero(occurrences["state"] != LATER)
    order = order[np.argsort(occurrences["high"][order])]
    high = occurrences["high"][order]
    low = occurrences["low"][order]
    if (run_start_mask(high) != run_start_mask(high, low)).any():
        fingerprint_order = np.lexsort((low, high))
        order = order[fingerprint_order]
        low = low[fingerprint_order]
    group_sizes = np.diff(run_offsets(high, low))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]

    is_first = np.ones(len(order), bool)
    for name in (*ROW_KEY, "start"):
        values = occurrences[name][order]
        group_min = np.minimum.reduceat(
            np.where(is_first, values, np.iinfo(values.dtype).max),
            lengths_to_offsets(group_sizes)[:-1],
        )
        is_first &= values == np.repeat(group_min, group_sizes)
    occurrences["state"][order] = np.where(is_first, REPEATED, LATER)
    exact_duplicates = order[is_first][
        ~run_start_mask(parent_indices(group_sizes)[is_first])
    ]
    return (
        np.delete(occurrences, exact_duplicates)
        if len(exact_duplicates)
        else occurrences
    )


def _maximal_runs(words: Words, mask: np.ndarray) -> pa.Array:
    doc_indices = parent_indices(words.counts)
    offsets = run_offsets(doc_indices, mask)
    start = offsets[:-1][mask[offsets[:-1]]]
    end = offsets[1:][mask[offsets[:-1]]]
    doc_offsets = words.first[doc_indices[start]]
    runs = pa.StructArray.from_arrays(
        [start - doc_offsets, end - doc_offsets], ["start", "end"]
    )
    return to_list_array(runs, np.searchsorted(start, words.first))


def _rebuild_texts(
    words: Words, word_mask: np.ndarray, single_spaces: bool
) -> pa.Array:
    """Rebuild each text from the words in ``word_mask``, dropping other words and their trailing whitespace."""
    if single_spaces:
        data, offsets = words.spaced()
        byte_mask = np.repeat(word_mask, np.diff(offsets))
        text_offsets = offsets[words.first]
        n_kept = segment_sums(word_mask, words.first)
        byte_mask[
            offsets[np.flatnonzero(word_mask)[np.cumsum(n_kept)[n_kept > 0] - 1] + 1]
            - 1
        ] = False
    else:
        data = words.data
        text_offsets = words.text_offsets
        boundaries = np.append(
            np.insert(words.starts, words.first[:-1], text_offsets[:-1]), len(data)
        )
        byte_mask = np.repeat(
            np.insert(word_mask, words.first[:-1], True), np.diff(boundaries)
        )
        byte_mask[text_offsets[1:] - 1] = False
    return to_binary_array(
        data[byte_mask], lengths_to_offsets(segment_sums(byte_mask, text_offsets))
    )
