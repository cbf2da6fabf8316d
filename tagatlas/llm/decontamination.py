"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    collect_set,
    expr,
    struct,
)

from tagatlas.llm.batches import ROW_KEY, select_keyed_rows, materialize_with_cleanup
from tagatlas.llm.positional_index import PositionalIndex, build_index, find_matches
from tagatlas.operators.joins import broadcast_if_small
from tagatlas.storage.scratch import release_materialized

WINDOW_WORDS = 10
_DOCUMENT_KEY = ["segment", "doc_no"]
# Number of words covered by the sorted ``matches``, counting overlapping words only once.
_COVERED_WORDS_SQL = """aggregate(matches, named_struct('words', 0L, 'reach', 0), (seen, found) -> named_struct(
    'words', seen.words + greatest(0, found.end - greatest(found.start, seen.reach)),
    'reach', greatest(seen.reach, found.end))).words"""


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted ``items`` and their ``matches`` for each indexed row.

    ``n_hit`` counts the words covered by a match of any window of a benchmark ``text``; see
    :func:`~tagatlas.llm.positional_index.find_matches`. ``items`` lists the distinct ``item_id`` values as
    strings. Items with a null id count towards ``n_hit`` but are not listed. Null and empty texts never match,
    and an empty benchmark flags no documents. Texts are never truncated, duplicate documents each get
    an output row, other columns are ignored, and an empty index returns an empty result.
    """
    grouped_matches = find_matches(index, benchmark, window_words, slop).groupBy(
        _DOCUMENT_KEY
    )
    doc_matches = grouped_matches.agg(
        array_sort(collect_set(struct("start", "end", "item_id"))).alias("found")
    )
    return (
        index.documents.join(doc_matches, _DOCUMENT_KEY, "left")
        .withColumn("matches", coalesce("found", array()))
        .select(
            "doc_id",
            "n_words",
            expr(_COVERED_WORDS_SQL).alias("n_hit"),
            array_sort(array_distinct(array_compact("matches.item_id"))).alias("items"),
            "matches",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows with any benchmark match, as defined by :func:`measure_contamination`, preserving all columns."""
    index = build_index(docs)
    matches = find_matches(index, benchmark, window_words, slop).select(_DOCUMENT_KEY)
    contaminated = materialize_with_cleanup(
        index.documents.join(matches, _DOCUMENT_KEY, "left_semi")
        .select(ROW_KEY)
        .distinct()
    )
    release_materialized(index.table)
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(contaminated), ROW_KEY, "left_anti")
        .select("row.*")
    )
