"""Tests for the recurrent language model: gradients, hidden state, token counts and held-out likelihood."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagatlas.llm.gru import GRUNetwork, SequenceWindow
from tagatlas.llm.language_model import document_log_probabilities, score_documents
from tagatlas.llm.queries import recurrent_scores
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    sort_records,
    split_words,
    read_stored_rows,
)

SMALL_NETWORK = GRUNetwork(hidden=3, n_classes=2, class_size=3)


@pytest.fixture
def weights():
    return np.random.default_rng(1).normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(6), 0))
    )


def expected_unigram_rows(docs, is_held_out):
    tokenized_docs = [[*split_words(lower_ascii(text)), None] for _, text in docs]
    train_docs = [
        tokens
        for (doc_id, _), tokens in zip(docs, tokenized_docs, strict=True)
        if not is_held_out(doc_id)
    ]
    counts = Counter(token for tokens in train_docs for token in tokens)
    total = counts.total()
    for (doc_id, _), tokens in zip(docs, tokenized_docs, strict=True):
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), total, base_score


def assert_unigram_columns(actual, expected):
    actual, expected = sort_records(row[:6] for row in actual), sort_records(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )


def test_backpropagation_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    window = SequenceWindow(
        rng.integers(6, size=(5, 4)),
        rng.integers(6, size=(5, 4)),
        rng.random((5, 4)) > 0.2,
    )
    state = rng.normal(size=(3, 4))
    gradient = np.empty_like(weights)
    SMALL_NETWORK.log_probabilities(weights, window, state.copy(), gradient)

    def loss(params):
        return -SMALL_NETWORK.log_probabilities(params, window, state.copy()).mean()

    numeric_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numeric_gradient, abs=1e-7)


def test_factored_probabilities_sum_to_one(weights):
    window = SequenceWindow(np.full((1, 6), 2), np.arange(6)[None], np.ones((1, 6)))
    assert np.exp(
        SMALL_NETWORK.log_probabilities(weights, window, np.zeros((3, 6)))
    ).sum() == pytest.approx(1)


def test_score_is_independent_of_windowing_and_batching(weights):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, 6, size), 0) for size in rng.integers(0, 30, 40)
    ]
    unbatched_scores = [
        document_log_probabilities(
            SMALL_NETWORK, weights, seq, np.array([len(seq)]), 0, 100
        )[0]
        for seq in sequences
    ]
    lengths = np.array([len(seq) for seq in sequences])
    assert document_log_probabilities(
        SMALL_NETWORK, weights, np.concatenate(sequences), lengths, 0, 50
    ) == pytest.approx(unbatched_scores)


def test_model_learns_long_range_dependency(spark):
    # The first word determines the last, which unigram and bigram counts cannot capture.
    docs = [(n, ("red a b c rose", "blue a b c sky")[n % 2]) for n in range(3000)]
    docs += [(-1, "red a b c rose"), (-2, "red a b c sky")]
    scores = {
        row.doc_id: row
        for row in score_documents(documents(spark, docs), col("doc_id") < 0).collect()
    }
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert math.log10(0.3) < scores[-1].score < math.log10(0.7)
    assert scores[-2].score < scores[-1].score - 1


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("lowest_held_out", [9004, -100])
def test_token_counts_are_exact_for_edge_case_rows(spark, lowest_held_out):
    docs = [
        doc
        for doc in make_edge_case_documents()
        if lowest_held_out > 0 or doc[0] is not None
    ] + [(9008, "ONE two")]
    actual = score_documents(
        documents(spark, docs), col("doc_id") >= lowest_held_out
    ).collect()
    assert_unigram_columns(
        actual,
        expected_unigram_rows(
            docs, lambda doc_id: doc_id is not None and doc_id >= lowest_held_out
        ),
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_dir):
    actual = recurrent_scores(spark, data_dir).collect()
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert_unigram_columns(
        actual,
        expected_unigram_rows(
            docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
        ),
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
