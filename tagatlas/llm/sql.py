"""DuckDB reference SQL for cross-checking selected queries on a second engine. Assumes tables with unique ids."""

from pathlib import Path


def load_sql(query_name: str) -> str:
    """Read the SQL statement from ``<query_name>.sql`` in this package."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
