"""Tests for the prefix-table tokenizer codec, compared with the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from tagatlas.llm.piece_codec import Decoder, Encoder
from tagatlas.llm.pieces import decode_ids, encode_texts, load_vocabulary
from tagatlas.llm.queries import piece_encoding
from tagatlas.llm.tables import piece_model_path
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    sort_records,
    read_stored_rows,
    table,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_vocabulary(piece_model_path()))


@pytest.fixture(scope="module")
def decoder(encoder):
    return Decoder(encoder.vocabulary)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\tthein=-.\n"), max_size=5))
def test_encode_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_handles_concatenated_pieces_and_long_runs_with_tied_scores(
    library, encoder
):
    rng = random.Random(1)
    pieces = list(encoder.vocabulary.pieces.values())
    continuation_pieces = [
        piece
        for piece in pieces
        if piece.isascii() and piece.islower() and piece.isalpha()
    ]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(3000)]
    texts += ["".join(rng.choices(continuation_pieces, k=80)) for _ in range(50)]
    texts += [
        f"{unit * n_repeats}x"
        for unit in (" ", "=", "a", "ab", "中")
        for n_repeats in range(140)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 270)
        | st.integers(0, 31999)
        | st.sampled_from([1, 229, 153, 132, 28705]),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(library, decoder, ids):
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) if ids else ""
    ]


@pytest.mark.usefixtures("small_batches")
def test_edge_case_rows_round_trip(spark, library):
    expected = [
        (doc_id, library.encode(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    encoded_df = encode_texts(
        documents(spark, make_edge_case_documents()), piece_model_path()
    )
    assert sort_records(encoded_df.collect()) == sort_records(expected)
    decoded_rows = decode_ids(encoded_df, piece_model_path()).collect()
    assert sort_records(decoded_rows) == sort_records(
        (doc_id, (text or "").replace("▁", " "))
        for doc_id, text in make_edge_case_documents()
    )


def test_decode_handles_null_and_out_of_range_ids(spark):
    encoded_df = table(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, None), (2, [None]), (3, [-1, 32000])],
    )
    assert sort_records(decode_ids(encoded_df, piece_model_path()).collect()) == [
        (1, ""),
        (2, " ⁇ "),
        (3, " ⁇  ⁇ "),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert encode_texts(
        invalid_utf8_df, piece_model_path()
    ).first().ids == library.encode("a�b")


def test_load_vocabulary_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        sentencepiece_model_pb2.ModelProto().SerializeToString()
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        load_vocabulary(str(tmp_path / "unigram.model"))


def test_piece_encoding_digests_match_sentencepiece(spark, data_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        ids = library.encode(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_records(piece_encoding(spark, data_dir).collect()) == sort_records(
        expected
    )
