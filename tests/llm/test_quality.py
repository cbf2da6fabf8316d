"""Tests for the line quality classifier: CRF inference compared with exhaustive enumeration, and held-out accuracy."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagatlas.llm.crf import LinearChainCRF, fit_crf, negative_log_likelihood
from tagatlas.llm.quality import fit_quality_model, label_lines, quality_score
from tagatlas.llm.queries import line_quality, train_quality_model
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    split_words,
    read_stored_rows,
    table,
    write_data_folder,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
ROW_OFFSETS = np.array([0, 4, 4, 5, 8])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_quality_model(spark, data_dir)


def test_marginals_and_likelihood_match_enumeration():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8, 3))
    parameters = rng.normal(size=7)
    labels = rng.integers(2, size=8)
    crf = LinearChainCRF(parameters[:3], parameters[3:].reshape(2, 2))
    label_sequences = np.array(list(itertools.product((0, 1), repeat=8)))
    non_start_positions = np.setdiff1d(range(8), ROW_OFFSETS)
    transition_scores = crf.transitions[
        label_sequences[:, non_start_positions - 1],
        label_sequences[:, non_start_positions],
    ]
    scores = label_sequences @ features @ crf.weights + transition_scores.sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert crf.marginals(features, ROW_OFFSETS) == pytest.approx(
        probabilities @ label_sequences
    )

    def loss(params, penalty=0.5):
        return negative_log_likelihood(params, features, labels, ROW_OFFSETS, penalty)

    assert loss(parameters, 0)[0] == pytest.approx(
        -np.log(probabilities[(label_sequences == labels).all(axis=1)][0])
    )
    numeric_gradient = [
        (loss(parameters + step)[0] - loss(parameters - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss(parameters)[1] == pytest.approx(numeric_gradient, abs=1e-6)
    fitted_crf = fit_crf(features, labels, ROW_OFFSETS, 0.5)
    assert (
        np.abs(loss(np.append(fitted_crf.weights, fitted_crf.transitions))[1]).max()
        < 0.02
    )


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    scored_by_id = {row.doc_id: row for row in line_quality(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_by_id.values()
    )
    labelled_rows = [
        (scored_by_id[doc_id], quality)
        for doc_id, quality in read_stored_rows(data_dir, "labels", "doc_id", "quality")
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, quality in labelled_rows
                    if row.held_out and quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, model, tmp_path):
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, quality ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0), 0)
        for doc_id, quality in labels
    ]
    docs = [
        (*doc, None, None, None)
        for doc in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    retrained_model = train_quality_model(
        spark, write_data_folder(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_mixed_document_score_is_byte_weighted_mean_of_line_probabilities(
    spark, data_dir, model
):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    labelled_texts = [
        (texts[doc_id], quality)
        for doc_id, quality in read_stored_rows(data_dir, "labels", "doc_id", "quality")
    ]
    good_text, bad_text = (
        next(
            text
            for text, quality in labelled_texts
            if quality == label and marker in text and text.count("\n") > 5
        )
        for label, marker in ((1, ""), (0, "###"))
    )
    docs_df = documents(spark, [(1, f"{good_text}\n\n{bad_text}")])
    lines = label_lines(docs_df, model).orderBy("line_no").collect()
    assert [line.line_no for line in lines] == [
        n for n, text in enumerate(f"{good_text}\n\n{bad_text}".split("\n"), 1) if text
    ]
    assert (
        np.mean(
            [line.good == (line.line_no <= good_text.count("\n") + 1) for line in lines]
        )
        >= 0.9
    )
    weighted_mean = np.average(
        [line.p_good for line in lines], weights=[line.n_bytes for line in lines]
    )
    assert docs_df.select(quality_score(model, col("text"))).first()[
        0
    ] == pytest.approx(weighted_mean)


@pytest.mark.usefixtures("small_batches")
def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = documents(spark, [*make_edge_case_documents(), (1, "a\n" * 5000)])
    labels = [
        (9000, 1),
        (9003, 0),
        (9003, 1),
        (9004, None),
        (9005, 1),
        (9005, 1),
        (9006, 2),
        (9007, 0),
        (None, 0),
    ]
    edge_case_model = fit_quality_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    scored_rows = docs_df.select(
        "doc_id", "text", quality_score(edge_case_model, col("text"))
    ).collect()
    assert len(scored_rows) == len(make_edge_case_documents()) + 1
    assert all(
        0 < score <= 1 if split_words(text) else score == 0
        for _, text, score in scored_rows
    )
    scores_by_id = {doc_id: score for doc_id, _, score in scored_rows}
    assert scores_by_id[9007] < 0.5 < scores_by_id[9005]


@pytest.mark.parametrize(("labels", "max_lines"), [([], 10), ([(1, 1)], 1)])
def test_score_is_one_half_without_training_lines(spark, labels, max_lines):
    docs_df = documents(spark, [(1, "two\nlines")])
    untrained_model = fit_quality_model(
        docs_df, table(spark, LABEL_SCHEMA, labels), max_lines=max_lines
    )
    assert docs_df.select(quality_score(untrained_model, col("text"))).first()[0] == 0.5
