"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed into one of 256 buckets. A bucket's register stores its minimum hash in a 16-bit
floating-point form: the leading zero count and the ten bits after the leading one. 0 means empty.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tagatlas.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tagatlas.llm.words import Words, rolling_hashes

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_REGISTERS = 1 << BUCKET_BITS
# Number of hash bits compared after the bucket prefix; a double represents them exactly.
VALUE_BITS = 52

# For each bucket, the order in which other buckets are probed when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        NUM_REGISTERS, -1
    )
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, deduplicated 64-bit shingle hashes of each text in a batch, concatenated into one array."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Shingle ASCII-lowercased texts. A text with at least one word but fewer than ``shingle_size`` is one shingle."""
        words = Words.of(texts, lower=True)
        widths = np.minimum(words.counts, shingle_size)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = rolling_hashes(
            words.hashes(),
            concat_ranges(words.first[:-1], counts),
            np.repeat(widths, counts),
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes, parent_indices(counts))
        return cls(
            hashes[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        terms = self.hashes, mix64(self.hashes + GOLDEN_GAMMA)
        return np.column_stack(
            [segment_sums(values, self.offsets, np.uint64) for values in terms]
        )

    def registers(self) -> np.ndarray:
        """Return one sketch per row. Sets are sorted, so the first hash in each bucket is its minimum."""
        text_idx = parent_indices(self.sizes)
        bucket_idx = (self.hashes >> 64 - BUCKET_BITS).astype(np.uint8)
        min_idx = np.flatnonzero(run_start_mask(bucket_idx, text_idx))
        fraction, exponent = np.frexp(
            (self.hashes[min_idx] << BUCKET_BITS >> 64 - VALUE_BITS | 1).astype(
                np.float64
            )
        )
        leading_zeros = VALUE_BITS - exponent
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.zeros((len(self.sizes), NUM_REGISTERS), np.uint16)
        registers[text_idx[min_idx], bucket_idx[min_idx]] = (
            leading_zeros + 1 << MANTISSA_BITS | mantissa
        )
        return registers


def band_keys(registers: np.ndarray, registers_per_band: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of each sketch.

    Short texts would otherwise collide on their empty registers, so these are first filled from non-empty
    ones, using the same probe order for all texts (Shrivastava's optimal densification).
    """
    densified = registers.astype(np.uint64)
    text_idx, bucket_idx = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for attempt in range(NUM_REGISTERS):
        if not len(text_idx):
            break
        probe_idx = _DENSIFICATION_ORDER[bucket_idx, attempt]
        probe_values = registers[text_idx, probe_idx]
        densified[text_idx, bucket_idx] = (
            probe_idx.astype(np.uint64) << 16 | probe_values
        )
        text_idx = text_idx[probe_values == 0]
        bucket_idx = bucket_idx[probe_values == 0]
    n_bands = NUM_REGISTERS // registers_per_band
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(registers_per_band):
        keys = mix64(keys ^ densified[:, row * n_bands : (row + 1) * n_bands])
    return keys


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others from matching registers, corrected for chance collisions."""
    n_matches = np.count_nonzero(other_sketches == sketch, axis=1)
    n_both_empty = np.count_nonzero(other_sketches[:, sketch == 0] == 0, axis=1)
    unique_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    return (
        n_matches - n_both_empty - expected_collisions(size, unique_sizes)[inverse]
    ) / (NUM_REGISTERS - n_both_empty)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint, non-empty sets of the given sizes.

    A bucket's minimum hash is approximately exponential, with a rate equal to the set size per bucket. Two
    minima collide if they fall in the same mantissa interval, whose width halves with every leading zero.
    """
    rate = size / NUM_REGISTERS
    other_rates = other_sizes[:, None] / NUM_REGISTERS
    lower_bounds = 0.5 ** np.arange(1, VALUE_BITS + 1)
    interval_probs = np.exp(-(rate + other_rates) * lower_bounds) - np.exp(
        -(rate + other_rates) * 2 * lower_bounds
    )
    return (
        NUM_REGISTERS
        * (
            rate * other_rates / (rate + other_rates) * interval_probs * lower_bounds
        ).sum(axis=1)
        / (1 << MANTISSA_BITS)
    )
