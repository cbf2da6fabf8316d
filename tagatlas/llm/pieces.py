"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_format

from tagatlas.llm.arrays import split_by_size
from tagatlas.llm.batches import Columns, select_keyed_texts, list_lengths, map_slices
from tagatlas.llm.piece_codec import SPACE_MARK, Decoder, Encoder, Vocabulary

DECODE_BATCH_IDS = 1 << 20


def encode_texts(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each ``text``, matching the sentencepiece library.

    No BOS or EOS tokens are added. If ``decode`` is true, the ``decoded`` column holds the round-tripped text.
    Each input row produces one output row, even if its id is null or duplicated. A null or empty text has no
    ids, and texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoder, decoder = get_codec()
        ids = encoder.encode(batch["text"])
        return (
            [batch["doc_id"], ids, decoder.decode(ids)]
            if decode
            else [batch["doc_id"], ids]
        )

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    return map_slices(
        select_keyed_texts(docs).select("doc_id", "text"), encode_batch, schema
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, matching the sentencepiece library.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown token.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, decoder = get_codec()
            for start, stop in split_by_size(
                list_lengths(batch["ids"]) + 1, DECODE_BATCH_IDS
            ):
                chunk = batch[start:stop]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": decoder.decode(chunk["ids"])}
                )

    rows = encoded.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "try_cast(ids AS array<int>) AS ids"
    )
    return rows.mapInArrow(decode_partition, "doc_id bigint, text string")


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary from a model file. The model must use BPE with byte fallback and no text normalisation."""
    model = model_format.ModelProto.FromString(Path(model_path).read_bytes())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = model_format.ModelProto.SentencePiece
    if (
        trainer_spec.model_type != model_format.TrainerSpec.BPE
        or not trainer_spec.byte_fallback
    ):
        raise ValueError(f"{model_path} is not a BPE model with byte fallback.")
    if (
        normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            f"{model_path} rewrites texts before encoding them, which is not supported."
        )

    def get_pieces(piece_type: int) -> dict[int, str]:
        return {
            token_id: entry.piece
            for token_id, entry in enumerate(model.pieces)
            if entry.type == piece_type
        }

    pieces = {
        token_id: piece.replace(SPACE_MARK, " ")
        for token_id, piece in get_pieces(piece_types.NORMAL).items()
    }
    scores = {piece: model.pieces[token_id].score for token_id, piece in pieces.items()}
    if (
        get_pieces(piece_types.USER_DEFINED)
        or get_pieces(piece_types.UNUSED)
        or not set("".join(scores)) <= scores.keys()
    ):
        raise ValueError(
            f"{model_path} has pieces that do not come from merging its characters."
        )
    byte_ids = {
        piece: token_id for token_id, piece in get_pieces(piece_types.BYTE).items()
    }
    return Vocabulary(
        pieces,
        scores,
        byte_ids=[byte_ids[f"<0x{byte:02X}>"] for byte in range(256)],
        specials=dict.fromkeys(get_pieces(piece_types.CONTROL), "")
        | {trainer_spec.unk_id: trainer_spec.unk_surface},
        unknown_id=trainer_spec.unk_id,
        adds_space=normalizer_spec.add_dummy_prefix,
    )


def _broadcast_codec(
    spark: SparkSession, model_path: str
) -> Callable[[], tuple[Encoder, Decoder]]:
    """Broadcast the fixed-size vocabulary and return a getter that builds and caches the codec once per Python worker."""
    vocabulary_broadcast = spark.sparkContext.broadcast(
        {"vocabulary": vars(load_vocabulary(model_path))}
    )

    def get_codec() -> tuple[Encoder, Decoder]:
        worker_cache = vocabulary_broadcast.value
        if "codec" not in worker_cache:
            vocabulary = Vocabulary(**worker_cache["vocabulary"])
            worker_cache["codec"] = Encoder(vocabulary), Decoder(vocabulary)
        return worker_cache["codec"]

    return get_codec
