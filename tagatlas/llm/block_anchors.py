"""Exact substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the minimum repeat length, so every repeat contains
a full block. Blocks are indexed by hash, and every block-length rolling window probes that index.
A block matched by a window other than itself is then extended to the minimum length, using every split of
the extra words between left and right. Extensions are grouped by 128-bit fingerprint, so cost is linear in
the number of copies, with no pairwise comparison. Overlapping extensions are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from tagatlas.llm.arrays import parent_indices, concat_ranges
from tagatlas.llm.batches import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    ROW_KEY_SCHEMA,
    Columns,
    select_keyed_texts,
    list_lengths,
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
    load_balancing_hashes,
    unpack_records,
)
from tagatlas.llm.repeats import (
    ALONE,
    OCCURRENCE_DTYPE,
    remove_spans,
    estimate_word_count,
    sort_for_shuffle,
    find_duplicate_spans,
    pack_occurrences,
)
from tagatlas.llm.words import Words, rolling_hashes
from tagatlas.storage.scratch import release_materialized

MIN_WORDS = 35
# The high 32 hash bits select the bucket, so probes store only the low 32. A false positive costs an extension.
PROBE_DTYPE = np.dtype("<u4")
BLOCK_DTYPE = np.dtype(
    [*ROW_KEY_FIELDS, ("start", "<i4"), ("key", PROBE_DTYPE), ("hit", "?")]
)


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    keep_first: bool = False,
    single_spaces: bool = False,
) -> DataFrame:
    """Remove from each ``text`` every span of at least ``min_words`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared exactly. The other occurrence may be in the same
    document and may overlap. With ``keep_first``, the first occurrence by doc_id and position is kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_repeated``, ``n_removed``, ``repeats`` (maximal
    spans of word positions) and the remaining ``text``, with its original spacing unless ``single_spaces`` is set.
    A null text has no words. Duplicate rows count as repeats of each other, but none counts as a later occurrence.
    Null ids sort last, other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= min_words < 1 << 16:
        raise ValueError("min_words must lie between 1 and 65535.")
    texts = select_keyed_texts(docs)
    block_words = (min_words + 1) // 2
    candidates = materialize_with_cleanup(_find_candidate_blocks(texts, block_words))
    spans = materialize_with_cleanup(
        _extend_blocks(texts, candidates, block_words, min_words)
    )
    release_materialized(candidates)
    return remove_spans(texts, spans, keep_first, single_spaces)


def _find_candidate_blocks(texts: DataFrame, block_words: int) -> DataFrame:
    """Return, per row key, the ``starts`` of the blocks whose hash matches more than one window."""
    n_bytes = estimate_word_count(texts) * (
        PROBE_DTYPE.itemsize + BLOCK_DTYPE.itemsize / block_words
    )
    n_buckets = choose_bucket_count(texts.sparkSession, n_bytes)

    def emit_blocks_and_probes(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        text_idx, position = words.windows(block_words)
        hashes = rolling_hashes(
            words.hashes(), words.first[text_idx] + position, block_words
        )
        probes = np.sort(hashes)
        is_aligned = position % block_words == 0
        text_idx, position, hashes = (
            text_idx[is_aligned],
            position[is_aligned],
            hashes[is_aligned],
        )
        row_id, text_hash = (batch[name].to_numpy()[text_idx] for name in ROW_KEY)

        # Avoid bucket skew from frequent blocks: a block already matched within this slice can go to any bucket,
        # and two probes per hash are enough to detect a duplicate.
        is_hit = _duplicate_key_mask(hashes, probes)
        bucket = assign_buckets(
            np.where(is_hit, load_balancing_hashes(row_id), hashes), n_buckets
        )
        block_buckets, blocks = pack_records(
            bucket,
            build_records(BLOCK_DTYPE, row_id, text_hash, position, hashes, is_hit),
        )
        probes = np.delete(probes, np.flatnonzero(probes[2:] == probes[:-2]))
        probe_buckets, probes = pack_records(
            assign_buckets(probes, n_buckets), probes.astype(PROBE_DTYPE)
        )
        are_blocks = np.repeat([True, False], [len(blocks), len(probes)])
        return [
            np.concatenate([block_buckets, probe_buckets]),
            pa.concat_arrays([blocks, probes]),
            are_blocks,
        ]

    def probe_bucket(bucket: pa.Table) -> Columns:
        blocks = unpack_records(
            bucket["records"].filter(bucket["are_blocks"]), BLOCK_DTYPE
        )
        probes = np.sort(
            unpack_records(
                bucket["records"].filter(pc.invert(bucket["are_blocks"])), PROBE_DTYPE
            )
        )
        is_hit = blocks["hit"] | _duplicate_key_mask(blocks["key"], probes)
        return [blocks[name][is_hit] for name in (*ROW_KEY, "start")]

    packed = map_slices(
        sort_for_shuffle(texts),
        emit_blocks_and_probes,
        f"{PACKED_BUCKET_SCHEMA}, are_blocks boolean",
    )
    candidates = map_buckets(packed, probe_bucket, f"{ROW_KEY_SCHEMA}, start int")
    return candidates.groupBy(*ROW_KEY).agg(collect_set("start").alias("starts"))


def _extend_blocks(
    texts: DataFrame, candidates: DataFrame, block_words: int, min_words: int
) -> DataFrame:
    """Extend candidate blocks to ``min_words`` words and return the spans that occur more than once."""
    n_candidates = candidates.agg(F.sum(size("starts"))).first()[0] or 0
    n_buckets = choose_bucket_count(
        texts.sparkSession, n_candidates * block_words * OCCURRENCE_DTYPE.itemsize
    )

    def emit_extensions(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        block_starts = batch["starts"].flatten().to_numpy()
        text_idx = parent_indices(list_lengths(batch["starts"]))
        block_starts = block_starts[np.lexsort((block_starts, text_idx))]
        # Extend left by less than a full block; anything further is an extension of the previous block.
        start = concat_ranges(
            block_starts - block_words + 1, np.full(len(block_starts), block_words)
        )
        text_idx = np.repeat(text_idx, block_words)
        in_bounds = (start >= 0) & (start + min_words <= words.counts[text_idx])
        text_idx, start = text_idx[in_bounds], start[in_bounds]
        high, low = (
            rolling_hashes(words.hashes(seed), words.first[text_idx] + start, min_words)
            for seed in (1, 2)
        )
        row_key = (batch[name].to_numpy()[text_idx] for name in ROW_KEY)
        return pack_occurrences(
            build_records(
                OCCURRENCE_DTYPE, *row_key, start, min_words, ALONE, high, low
            ),
            n_buckets,
        )

    return find_duplicate_spans(
        map_slices(
            sort_for_shuffle(texts.join(candidates, ROW_KEY)),
            emit_extensions,
            PACKED_BUCKET_SCHEMA,
        ),
        n_buckets,
    )


def _duplicate_key_mask(keys: np.ndarray, sorted_probes: np.ndarray) -> np.ndarray:
    second_idx = np.searchsorted(sorted_probes, keys) + 1
    is_duplicate = second_idx < len(sorted_probes)
    is_duplicate[is_duplicate] = (
        sorted_probes[second_idx[is_duplicate]] == keys[is_duplicate]
    )
    return is_duplicate
