"""Test helpers for building and reading small DataFrames, tables and text files."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tagatlas.sources.tables import PHOTO_FIELDS, SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. Tuples map to columns by position; columns missing from a dict are null."""
    fields = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, fields)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), table_path(str(folder), name)
        )
    return str(folder)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_photo_line(**fields: object) -> str:
    """Build a raw dump line from the given fields, leaving all others empty."""
    return "\t".join(
        "" if fields.get(name) is None else str(fields[name]) for name in PHOTO_FIELDS
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_parts(folder: Path) -> list[list[str]]:
    """Return the lines of each part file, asserting that the folder has a ``_SUCCESS`` marker."""
    assert (folder / "_SUCCESS").exists()
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(folder.glob("part-*"))
    ]


def read_output_lines(folder: Path) -> list[str]:
    return [line for part in read_output_parts(folder) for line in part]
