"""A distributed positional inverted index, with exact phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes of text. Word positions are
relative to the segment, and a posting list holds the positions of one term in one segment. As a result,
no list grows with the corpus, however frequent its term, and each segment can be searched independently.

Phrase search takes the postings of the phrase's rarest term, subtracts that term's offset in the phrase,
and intersects the result with the similarly shifted lists of the other terms, rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tagatlas.llm.arrays import (
    split_by_size,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from tagatlas.llm.batches import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    arrow_schema,
    clean_text,
    select_keyed_texts,
    list_lengths,
    to_list_array,
    materialize_with_cleanup,
    rebatch_texts,
)
from tagatlas.llm.words import ALPHANUMERIC, Words
from tagatlas.operators.joins import broadcast_if_small
from tagatlas.sinks.tables import write_table

SEGMENT_BYTES = 4 << 20
# Query texts are matched against each segment in blocks of about this size.
BLOCK_BYTES = 2 << 20
# Maximum number of candidate positions to intersect at once.
MAX_CANDIDATES_PER_STEP = 1 << 20
# Sentinel term whose postings are the start positions of the segment's documents. Real words are never empty.
BOUNDARY_TERM = ""

POSTING_SCHEMA = "segment bigint, term string, positions array<int>"
DOCUMENT_SCHEMA = (
    f"segment bigint, doc_no int, doc_id bigint, {ROW_KEY_SCHEMA}, n_words bigint"
)
INDEX_SCHEMA = f"{POSTING_SCHEMA}, {DOCUMENT_SCHEMA.removeprefix('segment bigint, ')}"
MATCH_SCHEMA = "segment bigint, doc_no int, item_id string, start int, end int"


@dataclass(frozen=True)
class PositionalIndex:
    """A stored table of posting and document rows. One task writes both for a segment, so they stay consistent."""

    table: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    @property
    def postings(self) -> DataFrame:
        return self.table.filter("term IS NOT NULL").select(
            "segment", "term", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        return self.table.filter("doc_no IS NOT NULL").drop("term", "positions")


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index the ``text`` column without a shuffle, writing to a new folder at ``path`` or to a scratch table.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each row is
    indexed as a separate document, even if its ``doc_id`` is null or duplicated. A null text has no words.
    """
    posting_schema = arrow_schema(POSTING_SCHEMA)
    document_schema = arrow_schema(DOCUMENT_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, rows in enumerate(
            rebatch_texts(batches, segment_bytes), TaskContext.get().partitionId() << 32
        ):
            words = _tokenize(rows["text"])
            tokens = pc.dictionary_encode(words.strings())
            term_ids = tokens.indices.to_numpy()
            terms = pa.concat_arrays(
                [tokens.dictionary, pa.array([BOUNDARY_TERM.encode()])]
            )
            positions = np.concatenate(
                [stable_argsort(term_ids), words.first[:-1]], dtype=np.int32
            )
            posting_lists = to_list_array(
                positions,
                lengths_to_offsets(np.append(np.bincount(term_ids), len(rows))),
            )
            document_columns = [
                np.arange(len(rows)),
                *rows.select(["doc_id", *ROW_KEY]).columns,
                words.counts,
            ]
            tables = [
                pa.table(
                    [np.full(len(terms), segment), terms, posting_lists],
                    schema=posting_schema,
                ),
                pa.table(
                    [np.full(len(rows), segment), *document_columns],
                    schema=document_schema,
                ),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    index_df = select_keyed_texts(docs).mapInArrow(index_partition, INDEX_SCHEMA)
    return PositionalIndex(
        write_table(index_df, path) if path else materialize_with_cleanup(index_df)
    )


def find_matches(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the index for sliding windows of each ``item_id``'s ``text``, returning ``MATCH_SCHEMA`` rows.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. It matches where its
    words appear in order in one document, with at most ``slop`` intervening words in total. ``start`` and
    ``end`` are word offsets in the document. Overlapping or adjacent matches of the same item are merged.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("A window needs a word, and the slop cannot be negative.")
    items = items.select(
        items["item_id"].cast("string").alias("item_id"),
        clean_text(items["text"]).alias("text"),
    )
    n_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    blocks = materialize_with_cleanup(
        items.groupBy(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)).cast("int").alias("block")
        ).agg(collect_set(struct("item_id", "text")).alias("items"))
    )

    @arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [
                    BOUNDARY_TERM,
                    *_to_term_array(_tokenize(block.values)).unique().to_pylist(),
                ]
                for block in texts
            ]
        )

    terms = materialize_with_cleanup(
        blocks.select("block", explode(extract_terms("items.text")).alias("term"))
    )
    postings = index.postings.join(broadcast_if_small(terms), "term")
    segments = index.documents.filter("doc_no = 0").select("segment")
    queries = segments.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).join(blocks, "block")
    queries = queries.select(
        col("segment").alias("asked_segment"),
        col("block").alias("asked_block"),
        "items",
    )
    match_schema = arrow_schema(MATCH_SCHEMA)

    def search_segment(
        key: tuple[pa.Scalar, ...], posting_lists: pa.Table, block: pa.Table
    ) -> pa.Table:
        item_ids, texts = block["items"][0].values.flatten()
        doc_no, item, start, end = _Segment(posting_lists).search(
            _tokenize(texts), window_words, slop
        )
        return pa.table(
            [
                np.full(len(item), key[0].as_py()),
                doc_no,
                item_ids.take(item),
                start,
                end,
            ],
            schema=match_schema,
        )

    cogrouped = postings.groupBy("segment", "block").cogroup(
        queries.groupBy("asked_segment", "asked_block")
    )
    return cogrouped.applyInArrow(search_segment, MATCH_SCHEMA)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, ALPHANUMERIC, lower=True)


def _to_term_array(words: Words) -> pa.Array:
    return words.strings().cast(pa.string())


class _Segment:
    """One segment's posting lists for the query terms, packed into a sorted array of (term id, position) keys."""

    def __init__(self, posting_lists: pa.Table) -> None:
        self.terms = posting_lists["term"].combine_chunks()
        # A trailing empty posting list represents all terms missing from the segment.
        self.lengths = np.append(list_lengths(posting_lists["positions"]), 0)
        self.offsets = lengths_to_offsets(self.lengths)
        self.positions = pc.list_flatten(posting_lists["positions"]).to_numpy()
        self.keys = np.append(
            parent_indices(self.lengths) << 32 | self.positions, np.iinfo(np.int64).max
        )
        boundary_id = self.terms.index(BOUNDARY_TERM).as_py()
        self.borders = self.positions[
            self.offsets[boundary_id] : self.offsets[boundary_id + 1]
        ]

    def search(
        self, words: Words, window_words: int, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the document, item, start and end arrays for the merged matches of the items' windows."""
        term_ids = (
            pc.index_in(_to_term_array(words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
            .astype(np.int64)
        )
        widths = np.minimum(words.counts, window_words)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item = parent_indices(window_counts)
        first_word = concat_ranges(words.first[:-1], window_counts)
        missing_cumsum = lengths_to_offsets(term_ids == len(self.terms))
        has_all_terms = (
            missing_cumsum[first_word + widths[item]] == missing_cumsum[first_word]
        )
        item = item[has_all_terms]
        first_word = first_word[has_all_terms]

        # Pad short windows by repeating their last offset, which does not affect the result.
        offsets = np.minimum(np.arange(widths.max(initial=1)), widths[item, None] - 1)
        rarest_first = np.take_along_axis(
            offsets,
            np.argsort(self.lengths[term_ids[first_word[:, None] + offsets]]),
            axis=1,
        )
        n_candidates = self.lengths[term_ids[first_word + rarest_first[:, 0]]] * (
            slop + 1
        )
        matches = [(np.zeros(0, np.int64),) * 4]
        for low, high in split_by_size(n_candidates, MAX_CANDIDATES_PER_STEP):
            window, start = self._intersect(
                term_ids, first_word[low:high], rarest_first[low:high], slop
            )
            window, start, end = self._in_order(
                term_ids, first_word, widths[item], window + low, start, slop
            )
            matches.append(
                _merge_matches(*self._within_documents(item[window], start, end))
            )
        return _merge_matches(*map(np.concatenate, zip(*matches, strict=True)))

    def _next(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after ``position``, or a value past all positions if there is none."""
        return self.keys[
            np.searchsorted(self.keys, term_ids << 32 | np.maximum(position, 0))
        ] - (term_ids << 32)

    def _intersect(
        self,
        term_ids: np.ndarray,
        first_word: np.ndarray,
        offsets: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate windows and starts where every term is within ``slop`` of its expected position."""
        rarest_term = term_ids[first_word + offsets[:, 0]]
        window = parent_indices(self.lengths[rarest_term])
        start = (
            self.positions[
                concat_ranges(self.offsets[rarest_term], self.lengths[rarest_term])
            ]
            - offsets[window, 0]
        )
        for rank in range(1, offsets.shape[1]):
            offset = offsets[window, rank]
            within_slop = (
                self._next(term_ids[first_word[window] + offset], start + offset - slop)
                <= start + offset + slop
            )
            window = window[within_slop]
            start = start[within_slop]
        return window, start

    def _in_order(
        self,
        term_ids: np.ndarray,
        first_word: np.ndarray,
        widths: np.ndarray,
        window: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the shortest in-order match from each position up to ``slop`` words before a candidate start."""
        if not slop:
            return window, start, start + widths[window]
        window = np.repeat(window, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        is_valid_start = self._next(term_ids[first_word[window]], start) == start
        window, start, last = (
            window[is_valid_start],
            start[is_valid_start],
            start[is_valid_start],
        )
        for offset in range(1, widths.max()):
            active = np.flatnonzero(widths[window] > offset)
            last[active] = self._next(
                term_ids[first_word[window[active]] + offset], last[active] + 1
            )
            within_slop = last - start < widths[window] + slop
            window = window[within_slop]
            start = start[within_slop]
            last = last[within_slop]
        return window, start, last + 1

    def _within_documents(
        self, item: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        start_doc, end_doc = (
            np.searchsorted(self.borders, position, side="right") - 1
            for position in (start, end - 1)
        )
        same_doc = start_doc == end_doc
        doc_offset = self.borders[start_doc]
        return (
            start_doc[same_doc],
            item[same_doc],
            (start - doc_offset)[same_doc],
            (end - doc_offset)[same_doc],
        )


def _merge_matches(
    document: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((start, item, document))
    first, end = merge_spans(
        np.cumsum(run_start_mask(document[order], item[order])),
        start[order],
        end[order],
    )
    return document[order[first]], item[order[first]], start[order[first]], end
