"""Score document quality line by line with a linear-chain conditional random field (CRF).

Each line is labelled good or bad from its own features and those of its neighbours. The forward-backward
algorithm gives each line's marginal probability of being good, and a document's quality score is the
mean of those probabilities, weighted by line length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from tagatlas.llm.arrays import lengths_to_offsets, segment_sums
from tagatlas.llm.batches import (
    Columns,
    clean_text,
    select_keyed_texts,
    map_slices,
    materialize_with_cleanup,
    text_slice_bounds,
)
from tagatlas.llm.crf import LinearChainCRF, fit_crf
from tagatlas.llm.exchange import unpack_records
from tagatlas.llm.line_features import N_BASE_FEATURES, Lines, add_context_features
from tagatlas.llm.words import to_binary_array
from tagatlas.storage.scratch import release_materialized

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 100_000
L2_PENALTY = 1.0
# Every nth training document is appended to the previous document's sequence.
SPLICE_INTERVAL = 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    penalty: float = L2_PENALTY,
) -> LinearChainCRF:
    """Fit the CRF on ``labels``, which assign a ``quality`` of 0 or 1 to a subset of ``doc_id`` values.

    Training uses a sample of whole documents, taken in order of hashed id and capped at ``max_documents``
    documents and ``max_lines`` lines in total. Each line inherits its document's label. Documents are
    concatenated in pairs so that the training sequences also contain label transitions.

    Null or invalid labels and ids with conflicting labels are dropped, and rows are deduplicated. Other
    columns are ignored. If there are no labelled lines, the model predicts 0.5 for every line.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        lines = Lines.of(batch["text"])
        packed_features = to_binary_array(
            lines.traits.ravel(), lines.first * N_BASE_FEATURES
        )
        return [
            batch["doc_id"],
            batch["text_hash"],
            batch["label"],
            np.diff(lines.first),
            packed_features,
        ]

    labelled_docs = (
        select_keyed_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "text_hash", "label", "text")
    )
    features_df = map_slices(
        labelled_docs,
        extract_features,
        "doc_id bigint, text_hash bigint, label int, n_lines int, traits binary",
    )
    features_df = materialize_with_cleanup(
        features_df.filter(col("n_lines").between(1, max_lines)).distinct()
    )
    # A single-partition window is safe here because it only sees the sampled ids.
    sample_window = Window.partitionBy(lit(0)).orderBy(xxhash64("doc_id"), "text_hash")
    running_totals = features_df.select(
        "doc_id", "text_hash", F.sum("n_lines").over(sample_window).alias("so_far")
    )
    sample_keys = broadcast(running_totals.filter(col("so_far") <= max_lines))
    sample = (
        features_df.join(sample_keys, ["doc_id", "text_hash"])
        .toArrow()
        .sort_by("so_far")
    )
    release_materialized(features_df)

    n_lines = sample["n_lines"].to_numpy()
    offsets = lengths_to_offsets(n_lines)
    offsets = np.append(
        np.delete(offsets[:-1], np.s_[SPLICE_INTERVAL - 1 :: SPLICE_INTERVAL]),
        offsets[-1],
    )
    features = add_context_features(
        unpack_records(sample["traits"], np.dtype(np.float32)).reshape(
            -1, N_BASE_FEATURES
        ),
        offsets,
    )
    return fit_crf(
        features, np.repeat(sample["label"].to_numpy(), n_lines), offsets, penalty
    )


def quality_score(model: LinearChainCRF, text: Column) -> Column:
    """Return a quality score from 0 to 1 for a text of any length. Null texts and texts without words score 0.

    The score depends only on the text, so identical texts score the same and the column works in any DataFrame.
    """

    def score_slice(texts: pa.Array) -> np.ndarray:
        lines = Lines.of(texts)
        weighted_sums = segment_sums(
            _predict_marginals(model, lines) * lines.lengths, lines.first, np.float64
        )
        return np.minimum(
            weighted_sums / np.maximum(segment_sums(lines.lengths, lines.first), 1), 1.0
        )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_slice(texts[start:stop])
                    for start, stop in text_slice_bounds(texts)
                ]
            )
        )

    return score(clean_text(text))


def label_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``doc_id``, 1-based ``line_no``, ``n_bytes``, ``p_good`` and ``good`` for each line containing a word."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        lines = Lines.of(batch["text"])
        doc_id = batch["doc_id"].take(
            np.repeat(np.arange(len(batch)), np.diff(lines.first))
        )
        p_good = _predict_marginals(model, lines)
        return [doc_id, lines.numbers, lines.lengths, p_good, p_good >= 0.5]

    schema = "doc_id bigint, line_no int, n_bytes int, p_good double, good boolean"
    return map_slices(
        select_keyed_texts(docs).select("doc_id", "text"), label_batch, schema
    )


def _predict_marginals(model: LinearChainCRF, lines: Lines) -> np.ndarray:
    return model.marginals(add_context_features(lines.traits, lines.first), lines.first)
