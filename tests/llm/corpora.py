"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagatlas.llm.batches import arrow_schema
from tagatlas.llm.tables import SCHEMAS
from tagatlas.sources.tables import table_path

Document = tuple[int | None, str | None]

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row_id",
    "text_hash",
    "row",
    "score",
    "held_out",
    "spans",
    "findings",
    "n_words",
    "label",
    "kept",
)


def random_text(seed: object, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual characters, duplicate rows and IDs, and a very long text and word."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "  Ünï cödé \x00 ▁mark  😀\U0001fae0 �\x1c  "),
        (None, random_text("no id", 70)),
        (None, None),
        (9005, random_text("twice", 70)),
        (9005, random_text("twice", 70)),
        (9006, random_text("same id", 70)),
        (9006, random_text("other text", 70)),
        (-7, random_text("long", 40_000)),
        (9007, "x" * 20_000),
    ]


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(_make_arrow_table(schema, records), schema).repartition(
        3
    )
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, records: Iterable[Document]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", records)


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to ``folder``, with all other tables empty, and return its path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, ())),
            table_path(str(folder), name),
        )
    return str(folder)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_records(records: Iterable[Iterable]) -> list[tuple]:
    """Return the records as tuples sorted by ``repr``, which works for nulls and mixed types."""
    return sorted(map(tuple, records), key=repr)


def _make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    fields = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(fields.names, record, strict=True)) for record in records], fields
    )
