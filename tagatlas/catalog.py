"""Registry of queries by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tagatlas import streaming
from tagatlas.plans import (
    corpus,
    counts,
    geography,
    ingest,
    jobs,
    models,
    network,
    rankings,
    sketches,
    tagging,
)

QUERY_MODULES = (
    jobs,
    ingest,
    corpus,
    geography,
    tagging,
    rankings,
    counts,
    network,
    sketches,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in QUERY_MODULES for name in module.__all__
}
