"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, redaction, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and
the benchmark. Every stage except the last preserves the columns of ``docs``. See each stage's operator for
how it handles null and duplicate ids, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tagatlas.llm.batches import materialize_with_cleanup
from tagatlas.llm.decontamination import drop_contaminated
from tagatlas.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tagatlas.llm.pieces import encode_texts
from tagatlas.llm.quality import quality_score
from tagatlas.llm.queries import MIN_QUALITY, train_quality_model
from tagatlas.llm.secret_scan import REDACTION_MARKER, redact_secrets
from tagatlas.llm.tables import load_table, piece_model_path
from tagatlas.storage.scratch import release_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including all documents with no words."""
    return docs.filter(
        quality_score(train_quality_model(spark, sf_dir), docs["text"]) >= MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars`` for the redacted texts."""
    redacted = redact_secrets(docs, repository=docs["doc_id"], owner=docs["source"])
    is_redacted = col("text").contains(REDACTION_MARKER)
    return redacted.withColumn(
        "n_chars", when(is_redacted, length("text")).otherwise(col("n_chars"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    return encode_texts(docs, piece_model_path()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
