"""Queries that run each operator on a full table in a data directory and reduce large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tagatlas.llm import (
    block_anchors,
    nearest_neighbours,
    positional_index,
    sparse_suffixes,
)
from tagatlas.llm.crf import LinearChainCRF
from tagatlas.llm.decontamination import measure_contamination
from tagatlas.llm.language_model import score_documents
from tagatlas.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tagatlas.llm.pieces import encode_texts
from tagatlas.llm.quality import fit_quality_model, quality_score
from tagatlas.llm.secret_scan import BASE_RULES, EXAMPLE, LIVE, scan_secrets
from tagatlas.llm.tables import load_table, piece_model_path
from tagatlas.llm.warc import read_warc, write_warc
from tagatlas.storage.scratch import resolve_output_folder

# Documents are assigned to folds by id. Each model holds out one fold for evaluation.
FOLDS, QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 5, 0, 1
MIN_QUALITY = 0.3
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=0.85)
QUERY_EVERY, NEIGHBOURS = 100, 10


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, decode it again, and return digests of both results."""
    encoded = encode_texts(
        load_table(spark, data_dir, "documents"), piece_model_path(), decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read the record metadata back."""
    folder = resolve_output_folder(spark, output, "warc")
    write_warc(load_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def recurrent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model on four of the five folds, and score all documents."""
    return score_documents(
        load_table(spark, data_dir, "documents"), _in_fold(LANGUAGE_MODEL_FOLD)
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the line quality model on the labels in four of the five folds, and score all documents."""
    docs = load_table(spark, data_dir, "documents")
    score = quality_score(train_quality_model(spark, data_dir), docs["text"])
    scored = docs.select(
        "doc_id", _in_fold(QUALITY_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a five-word shingle similarity threshold of 0.85, and keep the first of each group."""
    return near_duplicate_groups(
        load_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the 10 nearest neighbours of every 100th vector."""
    vectors = load_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours.search(
        nearest_neighbours.build_index(vectors), query_vectors, NEIGHBOURS
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index all documents, and count the words in each that are covered by 10-gram matches with the benchmark."""
    index = positional_index.build_index(
        load_table(spark, data_dir, "documents"), output
    )
    return measure_contamination(
        index, load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        _digest(col("items")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def anchored_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate passages of 35 words or more."""
    cleaned = block_anchors.remove_repeats(
        load_table(spark, data_dir, "documents"), single_spaces=True
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its ``source`` as the owner."""
    docs = load_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, col("doc_id"), col("source"), whole_matches=True)

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_findings(findings: Column) -> Column:
        return transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        _digest(format_findings(filter_findings("kind", *kinds))).alias("base_sha256"),
        array_join(format_findings(col("findings")), ",").alias("spans"),
        *(
            size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def suffix_array_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 words or more, keeping the first occurrence of each."""
    cleaned = sparse_suffixes.remove_repeats(
        load_table(spark, data_dir, "documents"), single_spaces=True
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


QUERIES = (
    piece_encoding,
    warc_round_trip,
    recurrent_scores,
    line_quality,
    near_duplicates,
    tree_neighbours,
    benchmark_contamination,
    anchored_repeats,
    secret_ownership,
    suffix_array_repeats,
)


def train_quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the line quality model on the documents and labels in ``data_dir``, excluding the held-out fold."""
    labels = load_table(spark, data_dir, "labels").filter(~_in_fold(QUALITY_FOLD))
    return fit_quality_model(load_table(spark, data_dir, "documents"), labels)


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
