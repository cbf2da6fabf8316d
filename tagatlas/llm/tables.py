"""Load corpus tables from a data directory and locate the matching tokenizer model."""

import os

from pyspark.sql import DataFrame, SparkSession

from tagatlas.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its Parquet files; ``SCHEMAS`` lists the usual schemas."""
    return spark.read.parquet(table_path(data_dir, name))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILENAME
    )
