"""Find and remove repeated passages with a sparse suffix array.

A *seed* is a short word n-gram. The minimiser of a window of ``min_words`` words is its leftmost seed
with the lowest hash. Identical windows have the same minimiser, so only suffixes that start at a
minimiser are kept: about one in eighteen by default. They are sorted by seed, which is enough to rule
out suffixes with a unique seed, and then by their words. Adjacent suffixes in that order are compared
word by word to extend their match to the right, and adjacent suffixes in left-context order to extend
it to the left. Matches with a combined length of at least ``min_words`` are marked, and the marked
spans of successive minimisers are merged into maximal repeats.

The suffix array is read in bounded batches, and a frequent seed may span many of them. Windows whose
seed lies on a batch boundary are therefore also matched across batches by a 128-bit fingerprint.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tagatlas.llm.arrays import run_offsets
from tagatlas.llm.batches import (
    ROW_KEY,
    Columns,
    arrow_schema,
    select_keyed_texts,
    map_slices,
    materialize_with_cleanup,
)
from tagatlas.llm.exchange import (
    PACKED_BUCKET_SCHEMA,
    choose_bucket_count,
    build_records,
    load_balancing_hashes,
)
from tagatlas.llm.repeats import (
    ALONE,
    LATER,
    OCCURRENCE_DTYPE,
    REPEATED,
    SPAN_DTYPE,
    SPAN_SCHEMA,
    covered_word_mask,
    remove_spans,
    estimate_word_count,
    sort_for_shuffle,
    find_duplicate_spans,
    occurrences_to_spans,
    pack_occurrences,
    spans_to_columns,
    group_spans_by_row,
    merge_span_records,
)
from tagatlas.llm.words import Words, rolling_hashes
from tagatlas.storage.scratch import release_materialized

MIN_WORDS = 50
SEED_WORDS = 16
# A suffix at ``position`` stores the words from ``start`` up to ``end``, covering all windows with that minimiser.
# ``behind`` (the left context) is stored reversed. In both ``ahead`` and ``behind``, a space terminates each word.
# Rows with null contexts are not suffixes but spans already known to be duplicates.
SUFFIX_SCHEMA = f"{SPAN_SCHEMA}, seed bigint, position int, ahead binary, behind binary"


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    keep_first: bool = True,
    single_spaces: bool = False,
) -> DataFrame:
    """Remove from each ``text`` every sequence of at least ``min_words`` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by
    doc_id and then by position, and the first is kept unless ``keep_first`` is false. ``seed_words``
    affects performance but never the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_repeated``, ``n_removed``, the maximal spans
    of word indices in ``repeats``, and the remaining ``text``, with its original spacing unless
    ``single_spaces`` is set. A null text has no words. Identical rows count as repeats of each other, but
    neither counts as the later occurrence. Null ids sort last, other columns are ignored, and empty input
    gives empty output.
    """
    if not 1 <= seed_words <= min_words < 1 << 16:
        raise ValueError("1 <= seed_words <= min_words <= 65535 must hold.")
    texts = select_keyed_texts(docs)
    seed_spans = materialize_with_cleanup(
        group_spans_by_row(_find_repeated_minimisers(texts, min_words, seed_words))
    )
    n_suffixes = seed_spans.agg(F.sum(size("spans"))).first()[0] or 0
    # Only windows of seeds on a batch boundary are shuffled, so one window per suffix is a generous estimate.
    n_buckets = choose_bucket_count(
        docs.sparkSession, n_suffixes * OCCURRENCE_DTYPE.itemsize
    )

    candidates = sort_for_shuffle(texts.join(seed_spans, ROW_KEY))
    suffixes = map_slices(
        candidates,
        lambda batch: _extract_suffixes(batch, min_words, seed_words),
        SUFFIX_SCHEMA,
    )
    suffix_array = suffixes.repartitionByRange("seed", *ROW_KEY).sortWithinPartitions(
        "seed", "ahead"
    )
    matches = materialize_with_cleanup(
        _compare_adjacent_suffixes(suffix_array, min_words, n_buckets)
    )
    release_materialized(seed_spans)
    in_batch_spans = matches.filter("start IS NOT NULL").drop("bucket", "records")
    cross_batch_spans = find_duplicate_spans(
        matches.filter("bucket IS NOT NULL").select("bucket", "records"), n_buckets
    )
    return remove_spans(
        texts, in_batch_spans.unionByName(cross_batch_spans), keep_first, single_spaces
    )


def find_minimisers(
    words: Words, min_words: int, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash, start, position and end of each minimiser.

    The last three are word indices; start and end bound all windows that share the minimiser.
    """
    seed_hashes = rolling_hashes(
        words.hashes(), np.arange(len(words.starts) - seed_words + 1), seed_words
    )
    # Pack each seed's index into the low 32 bits so that the sliding minimum also gives the argmin.
    minima = seed_hashes >> 32 << 32 | np.arange(len(seed_hashes), dtype=np.uint64)
    covered = 1
    seeds_per_window = min_words - seed_words + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    text_idx, position = words.windows(min_words)
    window_start = words.first[text_idx] + position
    argmin = (minima[window_start] & 0xFFFFFFFF).view(np.int64)
    offsets = run_offsets(argmin)
    first, last = offsets[:-1], offsets[1:] - 1
    # Minimiser hashes have small high bits, so swap the 32-bit halves to avoid bucket skew.
    seed = seed_hashes[argmin[first]]
    return (
        text_idx[first],
        seed << 32 | seed >> 32,
        window_start[first],
        argmin[first],
        window_start[last] + min_words,
    )


def _find_repeated_minimisers(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return spans over the first word of each suffix whose seed is not unique (the first pass of the sort)."""
    density = 2 / (min_words - seed_words + 2)
    n_buckets = choose_bucket_count(
        texts.sparkSession,
        estimate_word_count(texts) * density * OCCURRENCE_DTYPE.itemsize,
    )

    def pack_minimisers(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        text_idx, seed, _, position, _ = find_minimisers(words, min_words, seed_words)
        row_key = (batch[name].to_numpy()[text_idx] for name in ROW_KEY)
        return pack_occurrences(
            build_records(
                OCCURRENCE_DTYPE,
                *row_key,
                position - words.first[text_idx],
                1,
                ALONE,
                seed,
                0,
            ),
            n_buckets,
        )

    return find_duplicate_spans(
        map_slices(sort_for_shuffle(texts), pack_minimisers, PACKED_BUCKET_SCHEMA),
        n_buckets,
    )


def _extract_suffixes(
    batch: pa.RecordBatch, min_words: int, seed_words: int
) -> Columns:
    """Extract the suffixes at the marked minimisers, deduplicated within the batch so only the first is sorted."""
    words = Words.of(batch["text"])
    minimisers = find_minimisers(words, min_words, seed_words)
    is_marked = covered_word_mask(words, batch["spans"])[minimisers[3]]
    text_idx, seed, start, position, end = (column[is_marked] for column in minimisers)
    data, offsets = words.spaced()
    data = b" " + data.tobytes()

    context_to_row: dict[tuple[bytes, bytes], int] = {}
    bounds = zip(
        offsets[start].tolist(),
        offsets[position].tolist(),
        offsets[end].tolist(),
        strict=True,
    )
    contexts = (
        (data[middle + 1 : right + 1], data[left:middle][::-1])
        for left, middle, right in bounds
    )
    first_row = np.array(
        [
            context_to_row.setdefault(context, row)
            for row, context in enumerate(contexts)
        ],
        np.int64,
    )

    row_id, text_hash = (batch[name].to_numpy()[text_idx] for name in ROW_KEY)
    start, position, end = (
        word_idx - words.first[text_idx] for word_idx in (start, position, end)
    )
    is_later = (
        (row_id != row_id[first_row])
        | (text_hash != text_hash[first_row])
        | (position != position[first_row])
    )
    spans = build_records(SPAN_DTYPE, row_id, text_hash, start, end, is_later)
    unique_rows = np.unique(first_row)
    duplicate_spans = merge_span_records(spans[np.bincount(first_row)[first_row] > 1])
    nulls = [None] * len(duplicate_spans)
    return [
        *spans_to_columns(np.concatenate([spans[unique_rows], duplicate_spans])),
        np.concatenate(
            [seed[unique_rows], load_balancing_hashes(duplicate_spans["row_id"])]
        ).view(np.int64),
        position[unique_rows].tolist() + nulls,
        *([context[side] for context in context_to_row] + nulls for side in (0, 1)),
    ]


def _compare_adjacent_suffixes(
    suffix_array: DataFrame, min_words: int, n_buckets: int
) -> DataFrame:
    """Return rows that hold either a duplicate span or a packed bucket of windows to match across batches."""
    schema = f"{SPAN_SCHEMA}, {PACKED_BUCKET_SCHEMA}"
    span_schema = arrow_schema(SPAN_SCHEMA)
    bucket_schema = arrow_schema(PACKED_BUCKET_SCHEMA)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicate_spans = (
                batch.filter(batch["ahead"].is_null()).select(span_schema.names).columns
            )
            suffixes = batch.filter(batch["ahead"].is_valid())
            suffix_idx, windows = _match_windows(suffixes, min_words)
            seed = batch["seed"].to_numpy()
            on_boundary = np.isin(
                suffixes["seed"].to_numpy()[suffix_idx], seed[[0, -1]]
            ) & (windows["state"] != LATER)
            boundary_windows = _add_fingerprints(
                suffixes, suffix_idx[on_boundary], windows[on_boundary]
            )
            tables = [
                pa.table(duplicate_spans, schema=span_schema),
                pa.table(
                    spans_to_columns(occurrences_to_spans(windows)), schema=span_schema
                ),
                pa.table(
                    pack_occurrences(boundary_windows, n_buckets), schema=bucket_schema
                ),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return suffix_array.mapInArrow(compare_batches, schema)


def _match_windows(
    suffixes: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix index and occurrence record of every window, with its duplicate state in this sorted batch."""
    row_id, text_hash = (suffixes[name].to_numpy() for name in ROW_KEY)
    start, position, end = (
        suffixes[name].to_numpy() for name in ("start", "position", "end")
    )
    forward_lcp = _common_prefix_lengths(suffixes["ahead"])
    backward_order = pc.sort_indices(
        suffixes, [("seed", "ascending"), ("behind", "ascending")]
    ).to_numpy()
    backward_lcp = _common_prefix_lengths(suffixes["behind"].take(backward_order))
    backward_rank = np.argsort(backward_order)
    corpus_order = np.lexsort((position, text_hash, row_id))

    results = [(np.zeros(0, np.int64),) * 3]
    for n_left in range(int((position - start).max(initial=-1)) + 1):
        n_right = min_words - n_left
        suffix_idx = corpus_order[
            ((position - start >= n_left) & (end - position >= n_right))[corpus_order]
        ]
        # Two sorted suffixes share a prefix of a given length if and only if every adjacent pair between them does.
        group_key = (
            np.cumsum(forward_lcp < n_right) * len(position)
            + np.cumsum(backward_lcp < n_left)[backward_rank]
        )
        _, first, inverse, counts = np.unique(
            group_key[suffix_idx],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        first = suffix_idx[first[inverse]]
        is_later = (row_id[suffix_idx] != row_id[first]) | (
            text_hash[suffix_idx] != text_hash[first]
        )
        is_later |= position[suffix_idx] != position[first]
        results.append(
            (
                suffix_idx,
                position[suffix_idx] - n_left,
                np.select([is_later, counts[inverse] > 1], [LATER, REPEATED], ALONE),
            )
        )
    suffix_idx, window_start, state = map(np.concatenate, zip(*results, strict=True))
    order = np.argsort(suffix_idx, kind="stable")
    suffix_idx = suffix_idx[order]
    window_start = window_start[order]
    state = state[order]
    return suffix_idx, build_records(
        OCCURRENCE_DTYPE,
        row_id[suffix_idx],
        text_hash[suffix_idx],
        window_start,
        min_words,
        state,
        0,
        0,
    )


def _common_prefix_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length in words of the longest common prefix (LCP) of each text and the previous one."""
    lcp = np.zeros(len(texts), np.int64)
    for row, (previous, text) in enumerate(pairwise(texts.to_pylist()), start=1):
        length = min(len(previous), len(text))
        if not text.startswith(previous):
            diff_bits = int.from_bytes(previous[:length], "big") ^ int.from_bytes(
                text[:length], "big"
            )
            length -= (diff_bits.bit_length() + 7) // 8
        lcp[row] = text.count(b" ", 0, length)
    return lcp


def _add_fingerprints(
    suffixes: pa.RecordBatch, suffix_idx: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Set each window's 128-bit fingerprint in place and return the windows, which must be sorted by suffix."""
    digests = bytearray()
    word_offsets = windows["start"] - suffixes["start"].to_numpy()[suffix_idx]
    for start, end in pairwise(run_offsets(suffix_idx)):
        ahead, behind = (
            suffixes[side][suffix_idx[start]].as_py() for side in ("ahead", "behind")
        )
        words = behind[::-1].split() + ahead.split()
        for offset, width in zip(
            word_offsets[start:end].tolist(),
            windows["width"][start:end].tolist(),
            strict=True,
        ):
            digests += hashlib.blake2b(
                b" ".join(words[offset : offset + width]), digest_size=16
            ).digest()
    windows["high"], windows["low"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return windows
