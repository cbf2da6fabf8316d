"""Compare Spark results with the query's reference SQL run on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tagatlas.plans.sql import load_sql
from tagatlas.sources.tables import SCHEMAS, table_path


def run_reference_query(query: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL against the tables in ``data_dir``."""
    return run_sql(load_sql(query), data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if Path(path).is_dir() else path
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance of 1e-8."""
    assert [(field.name, field.type) for field in found.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert found.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
