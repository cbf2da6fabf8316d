"""Quality classifier features: the composition and repetition statistics of each line and its neighbours."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagatlas.llm.arrays import (
    GOLDEN_GAMMA,
    parent_indices,
    run_offsets,
    run_start_mask,
    stable_argsort,
    segment_sums,
)
from tagatlas.llm.words import Words, rolling_hashes, translate

PROSE_PUNCTUATION = ".,;:'\"()-?"
# The fraction of a line in each byte class is a feature. Lowercase letters and whitespace make up the rest.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    PROSE_PUNCTUATION.encode(),
    bytes(set(string.punctuation.encode()) - set(PROSE_PUNCTUATION.encode())),
    bytes(range(0x80, 0x100)),
)
SENTENCE_TERMINATORS = b'.?!"'
SHORT_WORD, LONG_WORD = 3, 20
PHRASE_WORDS = 4
# Ratios over a few words are noisy, so short lines are down-weighted. The weight is half its limit at this length.
HALF_WEIGHT_BYTES = 200
N_BASE_FEATURES = 18
# Base features of the current, previous and next lines, plus first-line and last-line flags and a bias term.
N_FEATURES = 3 * N_BASE_FEATURES + 3

_BYTE_CLASS_TABLE = bytes(
    next((n for n, byte_class in enumerate(BYTE_CLASSES, 1) if byte in byte_class), 0)
    for byte in range(256)
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. Text ``t`` spans lines ``first[t]`` up to ``first[t + 1]``."""

    traits: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on line feeds. Line numbers are 1-based; lengths are in bytes, excluding surrounding whitespace."""
        words = Words.of(texts)
        newline_positions = np.flatnonzero(words.data == ord("\n"))
        word_offsets = np.insert(np.searchsorted(words.starts, newline_positions), 0, 0)
        non_blank_idx = np.flatnonzero(np.diff(word_offsets))
        word_offsets = np.append(word_offsets[non_blank_idx], len(words.starts))
        line_offsets = np.searchsorted(word_offsets, words.first)
        line_numbers = (
            non_blank_idx
            + 1
            - np.repeat(
                np.searchsorted(newline_positions, words.text_offsets[:-1]),
                np.diff(line_offsets),
            )
        )
        lengths = words.ends[word_offsets[1:] - 1] - words.starts[word_offsets[:-1]]
        return cls(
            _compute_base_features(words, word_offsets, lengths, line_offsets),
            lengths,
            line_numbers,
            line_offsets,
        )


def add_context_features(
    base_features: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Return all ``N_FEATURES`` per line. At a sequence boundary, a line's own features replace the missing neighbour's."""
    is_first = run_start_mask(parent_indices(np.diff(line_offsets)))
    is_last = np.roll(is_first, -1)
    line_idx = np.arange(len(base_features))
    flags = np.column_stack([is_first, is_last, np.ones(len(base_features), bool)])
    return np.hstack(
        [
            base_features,
            base_features[line_idx - ~is_first],
            base_features[line_idx + ~is_last],
            flags,
        ],
        dtype=np.float32,
    )


def _compute_base_features(
    words: Words,
    word_offsets: np.ndarray,
    lengths: np.ndarray,
    line_offsets: np.ndarray,
) -> np.ndarray:
    n_words = np.diff(word_offsets)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    line_starts = words.starts[word_offsets[:-1]]
    class_ids = translate(words.data, _BYTE_CLASS_TABLE)
    byte_offsets = np.append(line_starts, len(words.data))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, word_offsets) / n_words

    line_idx = parent_indices(n_words)
    text_idx, positions = words.windows(PHRASE_WORDS)
    ngram_starts = words.first[text_idx] + positions
    is_duplicate_ngram = np.zeros(len(hashes), bool)
    is_duplicate_ngram[ngram_starts] = _duplicate_hash_mask(
        rolling_hashes(hashes, ngram_starts, PHRASE_WORDS), text_idx
    )
    # The square root amplifies small fractions so that rare byte classes still contribute.
    features = [
        np.sqrt(segment_sums(class_ids == n + 1, byte_offsets, np.int32) / lengths)
        for n in range(len(BYTE_CLASSES))
    ]
    features += [
        np.log(lengths) / 8,
        1 / n_words,
        np.log(lengths / n_words) / 2,
        word_fraction(word_lengths <= SHORT_WORD),
        word_fraction(word_lengths >= LONG_WORD),
        word_fraction(word_lengths == 1),
        word_fraction(~run_start_mask(hashes, line_idx)),
        word_fraction(_duplicate_hash_mask(hashes, line_idx)),
        word_fraction(is_duplicate_ngram),
        _duplicate_hash_mask(
            rolling_hashes(hashes, word_offsets[:-1], n_words),
            parent_indices(np.diff(line_offsets)),
        ),
        class_ids[line_starts] == 1,
        np.isin(words.data[line_starts + lengths - 1], list(SENTENCE_TERMINATORS)),
    ]
    weight = 2 * lengths / (lengths + HALF_WEIGHT_BYTES)
    return np.column_stack(
        [weight, *(weight * feature for feature in features)]
    ).astype(np.float32)


def _duplicate_hash_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag hashes that occur more than once in their group, comparing 32-bit keys. ``group_ids`` must be ascending."""
    keys = hashes * GOLDEN_GAMMA >> 32
    order = stable_argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order], group_ids[order]))
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_duplicate
