"""Train a GRU language model on a corpus and use it to score every document in full.

The network predicts *units*: one for each of the most frequent words, one for end-of-text, and one for
each spelling group of the remaining words. Within a group, a word's probability is proportional to its
exact training count plus 0.5, and all out-of-vocabulary words in the group count as a single word. This
lets a fixed-size network produce probabilities over a vocabulary of any size.

Training is data-parallel and runs in a few phases. In each phase, every task runs truncated backpropagation
on the next slice of its segments, and Spark averages the tasks' weights. Each training token is used once.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, desc, inline, lit, posexplode

from tagatlas.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from tagatlas.llm.batches import (
    arrow_schema,
    select_keyed_texts,
    materialize_with_cleanup,
)
from tagatlas.llm.gru import Adam, GRUNetwork, SequenceWindow
from tagatlas.llm.token_counts import (
    END_GROUP,
    Segment,
    count_tokens,
    unpack_term_counts,
    iter_segments,
    store_segments,
)
from tagatlas.storage.scratch import release_materialized

SMOOTHING = 0.5
SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)
MAX_BATCH_SIZE = 256
# Scores do not depend on window boundaries, so the scoring window is sized for NumPy efficiency.
SCORING_TOKENS = 4096
# Tasks with little text use a smaller batch size so that they still make about this many weight updates.
UPDATES_PER_TASK = 400
# Weights are split into this many shards, which are averaged across tasks in parallel.
NUM_WEIGHT_SHARDS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """The network dimensions, the backpropagation truncation length, and the learning rate for each phase."""

    network: GRUNetwork = GRUNetwork()
    window_steps: int = 24
    rates: tuple[float, ...] = (0.02, 0.01, 0.004)
    seed: int = 0


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps frequent words and spelling groups to unit ids, and stores each unit's total smoothed word count."""

    common_hashes: np.ndarray
    of_common: np.ndarray
    of_group: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_types: int

    @property
    def end(self) -> int:
        return int(self.of_group[END_GROUP])

    def of_terms(self, segment: Segment) -> np.ndarray:
        """Return the unit id of each term in a segment's dictionary."""
        common_idx = (
            pc.index_in(segment["hashes"], pa.array(self.common_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        unit_ids = self.of_group[segment["groups"]]
        unit_ids[common_idx >= 0] = self.of_common[common_idx[common_idx >= 0]]
        return unit_ids


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and return one ``SCORE_SCHEMA`` row per input row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. ``score`` is
    the model's log10 probability of the token sequence. ``base_score`` is the same under a unigram model with
    add-0.5 smoothing, and ``n_known`` is the number of tokens that occur in the training data.

    Null text is treated as empty and so has one token. Duplicate rows each count, ids may be null, and other
    columns are ignored. With no training rows, all units are equally likely. As with any data-parallel
    training, ``score`` varies slightly with the input partitioning; the other columns do not.
    """
    if not END_GROUP + 1 < config.network.n_units <= 1 << 15:
        raise ValueError(
            f"The network needs more than {END_GROUP + 1} units, and at most {1 << 15}."
        )
    texts = select_keyed_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    segments = store_segments(texts.select("doc_id", "held_out", "text"))
    token_counts = count_tokens(
        segments, n_leaders=config.network.n_units - END_GROUP - 1
    )
    vocab = _build_unit_vocabulary(token_counts, config.network.n_units)
    weights = _train(segments, vocab, config)
    scores = materialize_with_cleanup(
        _score_segments(segments, token_counts, vocab, weights, config.network)
    )
    release_materialized(segments, token_counts)
    return scores


def document_log_probabilities(
    network: GRUNetwork,
    weights: np.ndarray,
    unit_ids: np.ndarray,
    lengths: np.ndarray,
    eos_id: int,
    window_tokens: int,
) -> np.ndarray:
    """Return the natural log probability of each document in ``unit_ids``. Each is packed into a single batch slot."""
    batch_size = min(MAX_BATCH_SIZE, len(unit_ids) // int(lengths.max()))
    window_steps = -(-window_tokens // batch_size)
    slot_heap = [(0, slot) for slot in range(batch_size)]
    start_indices = np.empty(len(lengths), np.int64)
    for doc_idx in np.argsort(-lengths, kind="stable"):
        step, slot = slot_heap[0]
        start_indices[doc_idx] = step * batch_size + slot
        heapq.heapreplace(slot_heap, (step + int(lengths[doc_idx]), slot))
    flat_indices = (
        np.repeat(start_indices, lengths) + concat_ranges(0, lengths) * batch_size
    )
    sequences = np.full((max(slot_heap)[0] + 1, batch_size), eos_id, unit_ids.dtype)
    sequences[1:].put(flat_indices, unit_ids)
    state = np.zeros((network.hidden, batch_size), weights.dtype)
    log_probs = np.concatenate(
        [
            network.log_probabilities(weights, window, state)
            for window in _iter_windows(sequences, eos_id, window_steps)
        ]
    )
    return segment_sums(
        log_probs.take(flat_indices), lengths_to_offsets(lengths), np.float64
    )


def _iter_windows(
    sequences: np.ndarray, eos_id: int, window_steps: int
) -> Iterator[SequenceWindow]:
    """Split a (step, batch) array of unit ids into windows. The first step is only an input, never a target."""
    for start in range(0, len(sequences) - 1, window_steps):
        chunk = sequences[start : start + window_steps + 1]
        yield SequenceWindow(
            chunk[:-1], chunk[1:], (chunk[:-1] != eos_id).astype(np.float32)
        )


def _build_unit_vocabulary(token_counts: DataFrame, n_units: int) -> UnitVocabulary:
    """Assign unit ids by descending smoothed count, so that each softmax class holds units of similar frequency."""
    summaries = token_counts.filter("segment IS NULL")
    n_groups = END_GROUP + 1
    top_words = (
        summaries.select(inline("leaders"))
        .orderBy(desc("count"), "hash")
        .limit(n_units - n_groups)
    )
    top_hashes, top_groups, top_counts = (
        np.array(top_words.collect(), np.int64).reshape(-1, 3).T
    )
    group_tokens, group_types = np.zeros((2, n_groups), np.int64)
    by_group = summaries.select(posexplode(arrays_zip("tokens", "types"))).groupBy(
        "pos"
    )
    for group_id, *totals in by_group.agg(
        F.sum("col.tokens"), F.sum("col.types")
    ).collect():
        group_tokens[group_id], group_types[group_id] = totals

    residual_mass = (
        group_tokens
        + SMOOTHING * (group_types + 1)
        - np.bincount(top_groups, top_counts + SMOOTHING, n_groups)
    )
    # The end-of-text group reserves no mass for out-of-vocabulary words.
    residual_mass[END_GROUP] = group_tokens[END_GROUP] + SMOOTHING
    padding_mass = np.full(n_units - n_groups - len(top_counts), 1e-6)
    mass = np.concatenate([residual_mass, top_counts + SMOOTHING, padding_mass])
    order = np.argsort(-mass, kind="stable")
    unit_ids = np.argsort(order).astype(np.int16)
    return UnitVocabulary(
        top_hashes,
        unit_ids[n_groups:],
        unit_ids[:n_groups],
        mass[order],
        int(group_tokens.sum()),
        int(group_types.sum()),
    )


def _train(
    segments: DataFrame, vocab: UnitVocabulary, config: TrainingConfig
) -> np.ndarray:
    weights = config.network.initial_weights(vocab.mass, config.seed)
    tokens_df = segments.select("held_out", "lengths", "tokens", "hashes", "groups")
    tokens_per_task = vocab.n_tokens // max(1, tokens_df.rdd.getNumPartitions())
    batch_size = min(
        MAX_BATCH_SIZE,
        max(1, tokens_per_task // (UPDATES_PER_TASK * config.window_steps)),
    )
    for phase in range(len(config.rates)):
        deltas_df = _compute_weight_deltas(
            tokens_df, vocab, config, weights, phase, batch_size
        )
        if (
            shards := deltas_df.groupBy("part")
            .applyInArrow(_average_deltas, "part int, move binary")
            .collect()
        ):
            mean_delta = np.concatenate(
                [np.frombuffer(shard.move) for shard in sorted(shards)]
            )
            weights = (weights + mean_delta).astype(np.float32)
    return weights


def _compute_weight_deltas(
    tokens_df: DataFrame,
    vocab: UnitVocabulary,
    config: TrainingConfig,
    initial_weights: np.ndarray,
    phase: int,
    batch_size: int,
) -> DataFrame:
    """Train each partition for one phase and return its sharded weight delta with the number of ``tokens`` used."""
    network = config.network
    schema = "part int, tokens bigint, move binary"
    pa_schema = arrow_schema(schema)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(initial_weights.copy(), config.rates[phase])
        gradient = np.empty_like(initial_weights)
        n_tokens = 0
        for segment in iter_segments(batches):
            tokens = segment["tokens"][
                np.repeat(~segment["held_out"], segment["lengths"])
            ]
            start, end = (
                len(tokens) * boundary // len(config.rates)
                for boundary in (phase, phase + 1)
            )
            unit_ids = np.insert(vocab.of_terms(segment)[tokens], 0, vocab.end)[
                start : end + 1
            ]
            for sequences in _iter_training_batches(unit_ids, batch_size):
                state = np.zeros((network.hidden, sequences.shape[1]), np.float32)
                for window in _iter_windows(sequences, vocab.end, config.window_steps):
                    network.log_probabilities(
                        optimizer.weights, window, state, gradient
                    )
                    optimizer.step(
                        gradient
                        * (window.target.size / (batch_size * config.window_steps))
                    )
            n_tokens += end - start
        if n_tokens:
            delta_shards = [
                shard.tobytes()
                for shard in np.array_split(
                    optimizer.weights - initial_weights, NUM_WEIGHT_SHARDS
                )
            ]
            yield pa.record_batch(
                [
                    range(NUM_WEIGHT_SHARDS),
                    [n_tokens] * NUM_WEIGHT_SHARDS,
                    delta_shards,
                ],
                schema=pa_schema,
            )

    return tokens_df.mapInArrow(train_partition, schema)


def _iter_training_batches(
    unit_ids: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Split units into equal-length sequences, each prefixed with its preceding unit. Any remainder is a one-step batch."""
    n_steps, remainder = divmod(len(unit_ids) - 1, batch_size)
    yield unit_ids[np.arange(n_steps + 1)[:, None] + n_steps * np.arange(batch_size)]
    if remainder:
        yield np.stack([unit_ids[-remainder - 1 : -1], unit_ids[-remainder:]])


def _average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for batch in batches:
        for row in batch.to_pylist():
            weighted_sum += row["tokens"] * np.frombuffer(
                row["move"], np.float32
            ).astype(np.float64)
            n_tokens += row["tokens"]
    yield pa.record_batch(
        {"part": batch["part"][:1], "move": [(weighted_sum / n_tokens).tobytes()]}
    )


def _score_segments(
    segments: DataFrame,
    token_counts: DataFrame,
    vocab: UnitVocabulary,
    weights: np.ndarray,
    network: GRUNetwork,
) -> DataFrame:
    """Run inference map-side, then cogroup each segment with its term counts to compute document scores."""
    passthrough_cols = ["segment", "doc_ids", "held_out", "lengths", "tokens"]
    unit_scores_schema = (
        f"{segments.select(passthrough_cols).schema.toDDL()}, unit_scores array<double>"
    )
    unit_scores_pa_schema = arrow_schema(unit_scores_schema)
    output_pa_schema = arrow_schema(SCORE_SCHEMA)
    log_total = math.log10(vocab.n_tokens + SMOOTHING * (vocab.n_types + 1))

    def score_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            unit_ids = vocab.of_terms(segment)[segment["tokens"]]
            lengths = segment["lengths"]
            log_probs = document_log_probabilities(
                network, weights, unit_ids, lengths, vocab.end, SCORING_TOKENS
            )
            scores = log_probs / math.log(10) - segment_sums(
                np.log10(vocab.mass)[unit_ids], lengths_to_offsets(lengths), np.float64
            )
            row = segment.rows.slice(segment.row, 1).select(passthrough_cols)
            yield pa.record_batch(
                [*row.columns, [scores]], schema=unit_scores_pa_schema
            )

    def add_word_scores(segment_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        segment = Segment(segment_rows, 0)
        term_counts = unpack_term_counts(count_rows["replies"])
        tokens = segment["tokens"]
        lengths = segment["lengths"]
        word_scores = segment_sums(
            np.log10(term_counts + SMOOTHING)[tokens],
            lengths_to_offsets(lengths),
            np.float64,
        )
        n_known = segment_sums((term_counts > 0)[tokens], lengths_to_offsets(lengths))
        count_cols = [lengths, n_known, np.full(len(lengths), vocab.n_tokens)]
        score_cols = [
            word_scores - lengths * log_total,
            word_scores + segment["unit_scores"],
        ]
        return pa.table(
            [
                segment_rows["doc_ids"][0].values,
                segment["held_out"],
                *count_cols,
                *score_cols,
            ],
            schema=output_pa_schema,
        )

    unit_scores_df = segments.select(*passthrough_cols, "hashes", "groups").mapInArrow(
        score_units, unit_scores_schema
    )
    term_counts_df = token_counts.filter("segment IS NOT NULL").select(
        "segment", "replies"
    )
    return (
        unit_scores_df.groupBy("segment")
        .cogroup(term_counts_df.groupBy("segment"))
        .applyInArrow(add_word_scores, SCORE_SCHEMA)
    )
