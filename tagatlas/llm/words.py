"""Split a batch of texts into words and hash them without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagatlas.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
# Hash words in chunks of this size to keep temporary arrays small.
HASH_CHUNK_SIZE = 1 << 14

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a contiguous array into Arrow binary values at ``offsets``, which count elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``
    and the bytes from ``text_offsets[t]`` up to ``text_offsets[t + 1]``, ending in an appended line feed.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts into words, treating nulls as empty. ``lower`` lowercases ASCII letters only."""
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, offsets = to_byte_buffer(pc.ascii_lower(texts) if lower else texts)
        word_mask = translate(data, word_bytes).view(bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(
            data,
            offsets,
            word_mask,
            boundaries[0::2],
            boundaries[1::2],
            np.searchsorted(boundaries, offsets) // 2,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        data = self.data.copy()
        keep_mask = self.inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk_start in range(0, len(hashes), HASH_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + HASH_CHUNK_SIZE)
            hashes[chunk] = _hash_words(
                uint64_view,
                self.starts[chunk],
                self.ends[chunk] - self.starts[chunk],
                seed,
            )
        return hashes

    def windows(self, width: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and in-text position of each sliding window of ``width`` words at stride ``step``."""
        counts = np.maximum((self.counts - width) // step + 1, 0)
        return (
            np.repeat(np.arange(len(counts)), counts),
            concat_ranges(0, counts) * step,
        )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of the ``width`` word hashes at each start index, using prefix sums."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _hash_words(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    salts = mix64((lengths + (seed << 32)).view(np.uint64))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salts
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    blocks ^= salts[word_idx] + offsets.view(np.uint64) * GOLDEN_GAMMA
    hashes[long_word_idx] += np.add.reduceat(
        mix64(blocks), lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return hashes
