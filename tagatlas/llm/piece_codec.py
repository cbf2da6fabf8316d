"""Encode and decode text with a SentencePiece BPE vocabulary, using dynamic programming over prefixes.

Two pieces are *compatible* if encoding their concatenated text yields the same two pieces. A sequence of
pieces is the encoding of its text if and only if all adjacent pairs are compatible (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Every prefix of a text therefore has a unique last piece:
among the pieces that end there, the one compatible with the last piece of the preceding text. An
Aho-Corasick automaton lists the pieces that end at each byte, a table records the compatible one, and the
token ids are recovered by backtracking from the end.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagatlas.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, segment_sums
from tagatlas.llm.batches import list_lengths, to_list_array
from tagatlas.llm.words import to_binary_array, to_byte_buffer

# The character that SentencePiece uses to represent a space.
SPACE_MARK = "▁"
NO_PIECE = -1
# Runs up to this many bytes are encoded in one vectorized pass that advances each run by a byte per step.
LOCKSTEP_BYTES = 96
PAIR_CACHE_BITS = 20

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class Vocabulary:
    """Maps token ids to pieces, bytes and special tokens. Pieces use literal spaces instead of ``SPACE_MARK``."""

    pieces: dict[int, str]
    scores: dict[str, float]
    byte_ids: list[int]
    specials: dict[int, str]
    unknown_id: int
    adds_space: bool

    @property
    def size(self) -> int:
        return len(self.pieces) + len(self.byte_ids) + len(self.specials)


class PieceAutomaton:
    """Aho-Corasick automaton that finds all pieces ending at a given byte.

    ``step[state, byte]`` is the next state and ``longest[state]`` is the longest piece ending in that state.
    ``shorter[piece]`` links to the next shorter match, and the chain ends at ``NO_PIECE``.
    """

    def __init__(self, ids: dict[bytes, int], vocab_size: int) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}, key=len
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self.step = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.longest = np.full(len(prefixes), NO_PIECE)
        self.shorter = np.full(vocab_size, NO_PIECE)
        for _, level in groupby(prefixes[1:], key=len):
            edges = [
                (
                    state_by_prefix[prefix],
                    state_by_prefix[prefix[:-1]],
                    prefix[-1],
                    ids.get(prefix, NO_PIECE),
                )
                for prefix in level
            ]
            state, parent, byte, piece = np.array(edges).T
            suffix_link = self.step[parent, byte]
            self.step[parent, byte] = state
            self.step[state] = self.step[suffix_link]
            self.longest[state] = np.where(
                piece == NO_PIECE, self.longest[suffix_link], piece
            )
            self.shorter[piece[piece != NO_PIECE]] = self.longest[
                suffix_link[piece != NO_PIECE]
            ]


class Encoder:
    """Encodes texts as token ids. Pair compatibility checks are cached, so reusing an instance is faster."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        ids = {
            piece.encode(): token_id for token_id, piece in vocabulary.pieces.items()
        }
        self.automaton = PieceAutomaton(ids, vocabulary.size)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.lengths = np.ones(vocabulary.size, np.int64)
        self.lengths[list(ids.values())] = list(map(len, ids))
        self.never_joined = np.ones(1 << 16, bool)
        self.never_joined[
            [left << 8 | right for piece in ids for left, right in pairwise(piece)]
        ] = False
        self.compatible = lru_cache(maxsize=1 << 15)(self._compatible)
        self.remembered = np.full(1 << PAIR_CACHE_BITS, -1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        Texts are split into runs at boundaries that no piece can span, and each distinct run is encoded once.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.vocabulary.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids = self._encode_runs(*to_byte_buffer(runs.dictionary)).take(runs.indices)
        return to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _encode_runs(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        # Byte fallback: a position where no piece ends keeps its byte token.
        last_piece = self.byte_ids[data]
        is_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= LOCKSTEP_BYTES
        self._fill_table(data, starts[is_short], ends[is_short], last_piece)
        self._walk_back(starts[is_short], ends[is_short], last_piece, is_end)
        for start, end in zip(starts[~is_short], ends[~is_short], strict=True):
            self._encode_long_run(
                data[start:end], last_piece[start:end], is_end[start:end]
            )
        return to_list_array(
            last_piece[is_end], lengths_to_offsets(segment_sums(is_end, offsets))
        )

    def _fill_table(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        state = np.zeros(len(positions), np.int64)
        depth = 1
        while len(positions):
            state = self.automaton.step[state, data[positions]]
            pending = positions
            piece = self.automaton.longest[state]
            while (matched := piece != NO_PIECE).any():
                pending, piece = pending[matched], piece[matched]
                length = self.lengths[piece]
                prev_piece = np.where(
                    length < depth,
                    last_piece[pending - length],
                    self.vocabulary.unknown_id,
                )
                is_compatible = self._all_compatible(prev_piece, piece)
                last_piece[pending[is_compatible]] = piece[is_compatible]
                piece = np.where(is_compatible, NO_PIECE, self.automaton.shorter[piece])
            is_active = positions + 1 < ends
            positions = positions[is_active] + 1
            ends = ends[is_active]
            state = state[is_active]
            depth = depth + 1

    def _walk_back(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        last_piece: np.ndarray,
        is_end: np.ndarray,
    ) -> None:
        while len(ends):
            is_end[ends - 1] = True
            ends = ends - self.lengths[last_piece[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]

    def _encode_long_run(
        self, run: np.ndarray, last_piece: np.ndarray, is_end: np.ndarray
    ) -> None:
        """Fill the table and backtrack for a single run, where vectorization would only add overhead."""
        tables = (
            self.automaton.step,
            self.automaton.longest,
            self.automaton.shorter,
            self.lengths,
            last_piece,
        )
        step, longest, shorter, lengths, last_piece = map(memoryview, tables)
        state, sentinel_id = 0, self.vocabulary.unknown_id
        for pos, byte in enumerate(run.tobytes()):
            state = step[state, byte]
            piece = longest[state]
            while piece != NO_PIECE:
                if self.compatible(
                    (
                        last_piece[pos - lengths[piece]]
                        if lengths[piece] <= pos
                        else sentinel_id
                    ),
                    piece,
                ):
                    last_piece[pos] = piece
                    break
                piece = shorter[piece]
        pos = len(run) - 1
        while pos >= 0:
            is_end[pos] = True
            pos -= lengths[last_piece[pos]]

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check each pair for compatibility, using a hash table of cached pairs with the result in the lowest bit."""
        vocab_size = self.vocabulary.size
        pairs = left.astype(np.int64) * vocab_size + right
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - PAIR_CACHE_BITS).view(
            np.int64
        )
        entries = self.remembered[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
        results = np.array(
            [self.compatible(*divmod(pair, vocab_size)) for pair in new_pairs.tolist()],
            bool,
        )
        self.remembered[slots[cache_misses]] = entries[cache_misses] = (
            new_pairs << 1 | results
        )[inverse]
        return (entries & 1).astype(bool)

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether applying BPE merges to the pair's concatenated text reproduces the pair.

        Merges are applied by highest score, then leftmost. A byte or special ``left`` token contributes no text.
        """
        pieces = self.vocabulary.pieces
        scores = self.vocabulary.scores
        expected = [pieces[left], pieces[right]] if left in pieces else [pieces[right]]
        symbols = list("".join(expected))
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.byte_of = {
            token_id: byte for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        self.text_of = vocabulary.pieces | vocabulary.specials
        token_ids = range(vocabulary.size)
        self.bytes = pa.array(
            [
                (
                    bytes([self.byte_of[i]])
                    if i in self.byte_of
                    else self.text_of[i].encode()
                )
                for i in token_ids
            ]
        )
        self.is_special = np.array([i in vocabulary.specials for i in token_ids])
        self.loses_space = (
            np.array([vocabulary.pieces.get(i, "")[:1] == " " for i in token_ids])
            & vocabulary.adds_space
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list. Null lists are treated as empty, and null or out-of-range ids as the unknown token."""
        offsets = lengths_to_offsets(list_lengths(id_lists))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self.vocabulary.size), ids, self.vocabulary.unknown_id
        )
        raw_texts = pc.binary_join(
            to_list_array(self.bytes.take(ids), offsets), pa.scalar(b"")
        ).to_pylist()
        special_counts = segment_sums(self.is_special[ids], offsets)
        texts = []
        for raw, n_special, (start, end) in zip(
            raw_texts, special_counts, pairwise(offsets), strict=True
        ):
            text = raw.decode(errors="replace")
            if n_special or "�" in text:
                texts.append(self._decode_by_piece(ids[start:end].tolist()))
            else:
                texts.append(
                    text[1:] if text and self.loses_space[ids[start]] else text
                )
        return pa.array(texts, pa.string())

    def _decode_by_piece(self, ids: Sequence[int]) -> str:
        """Decode piece by piece. Special tokens break up UTF-8 byte sequences, and each invalid byte becomes U+FFFD."""
        parts = []
        for is_byte_run, run in groupby(ids, key=self.byte_of.__contains__):
            if is_byte_run:
                escaped = bytes(self.byte_of[token_id] for token_id in run).decode(
                    errors="surrogateescape"
                )
                parts.append(_ESCAPED_BYTE.sub("�", escaped))
            else:
                parts.extend(self.text_of[token_id] for token_id in run)
        first_nonempty_id = next(
            (token_id for token_id in ids if self.text_of.get(token_id) != ""), ids[0]
        )
        return "".join(parts)[int(self.loses_space[first_nonempty_id]) :]
