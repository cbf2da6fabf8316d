"""New folders inside the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from weakref import WeakKeyDictionary

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tagatlas.storage.files import resolve_filesystem

logger = logging.getLogger(__name__)

_local_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scratch_roots: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temp folder; their config is not modified."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    if context not in _local_folders:
        _local_folders[context] = f"file:{tempfile.mkdtemp(prefix='tagatlas-')}"
    return _local_folders[context]


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if given, otherwise a new folder for the job's results that is not deleted at exit."""
    folder = (
        output
        or f"{get_checkpoint_folder(spark)}/tagatlas-output/{name}-{uuid.uuid4().hex}"
    )
    logger.info("Storing %s in %s", name, folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, under a per-run folder that is deleted at exit."""
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _scratch_roots:
        root = _scratch_roots.setdefault(
            checkpoint_folder,
            f"{checkpoint_folder}/tagatlas-scratch-{uuid.uuid4().hex}",
        )
        atexit.register(_delete_scratch_folder, *resolve_filesystem(spark, root))
    return f"{_scratch_roots[checkpoint_folder]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and makes generated IDs stable.
    Unlike caching, it also gives the planner accurate size statistics, so the table is broadcast in
    joins only when it really is small.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. The tables must not be read afterwards."""
    for table in tables:
        _delete_scratch_folder(
            *resolve_filesystem(table.sparkSession, _table_folders.pop(table))
        )


@contextmanager
def materialized(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits. Intended for long-running jobs.

    The table is read through ``reader`` because a stream's own session has adaptive query execution disabled.
    """
    path = new_scratch_path(reader)
    try:
        rows.write.parquet(path)
        yield reader.read.schema(rows.schema).parquet(path)
    finally:
        _delete_scratch_folder(*resolve_filesystem(reader, path))


def _delete_scratch_folder(file_system: FileSystem, scratch_path: str) -> None:
    with suppress(FileNotFoundError):
        file_system.delete_dir(scratch_path)
