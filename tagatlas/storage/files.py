"""File system helpers for job output directories, backed by PyArrow.

PyArrow supports local and mounted disks, HDFS, S3, Google Cloud Storage and Azure storage. It reads
credentials from the environment, not from the Spark configuration. Inputs are only opened by Spark.
"""

import os
import posixpath
import re
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark writes this file last, only after all output is committed.
SUCCESS_MARKER = "_SUCCESS"

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*)|(?=/)))?(?P<path>.*)",
    re.DOTALL,
)
# Maps Spark URI schemes to their PyArrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_default_fs_cache: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize a path to the fully qualified URI that Spark would resolve it to, without accessing it."""
    uri = _URI_PATTERN.fullmatch(path)
    fs_uri = uri if uri["scheme"] else _URI_PATTERN.fullmatch(_get_default_fs(spark))
    if fs_uri["scheme"] in (None, "file"):
        return f"file://{os.path.abspath(uri['path'])}"
    # On a remote file system, relative paths resolve against the user's home directory.
    absolute_path = posixpath.join("/user", spark.sparkContext.sparkUser(), uri["path"])
    return f"{fs_uri['scheme']}://{fs_uri['host'] or ''}{posixpath.normpath(absolute_path)}"


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to its PyArrow file system and the path within that file system."""
    scheme, host, fs_path = _URI_PATTERN.fullmatch(qualify_path(spark, path)).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    file_system, root = _open_filesystem(
        _ARROW_SCHEMES.get(scheme, scheme), host or "default"
    )
    return file_system, root.rstrip("/") + fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, fs_path = resolve_filesystem(spark, path)
    return file_system.get_file_info(fs_path).type != fs.FileType.NotFound


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, fs_path = resolve_filesystem(spark, path)
    return file_system.get_file_info(fs_path).type == fs.FileType.Directory


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output folder already exists: {path}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add the ``_SUCCESS`` marker to a newly written directory, for clusters where Spark omits it."""
    if not is_complete(spark, folder):
        write_text_atomically(spark, f"{folder}/{SUCCESS_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def names_in(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    file_system, fs_path = resolve_filesystem(spark, folder)
    entries = file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.base_name.startswith(prefix)
    )


def list_complete_folders(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """Return the sorted paths of completed subdirectories of ``parent`` whose names start with ``prefix``."""
    folders = (f"{parent}/{name}" for name in names_in(spark, parent, prefix))
    return [folder for folder in folders if is_complete(spark, folder)]


def rename(spark: SparkSession, folder: str, name: str, new_name: str) -> None:
    """Rename a file within its directory."""
    file_system, fs_path = resolve_filesystem(spark, folder)
    file_system.move(f"{fs_path}/{name}", f"{fs_path}/{new_name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, fs_path = resolve_filesystem(spark, path)
    with file_system.open_input_stream(fs_path) as stream:
        return stream.read().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temporary file and rename, so readers never see partial content."""
    file_system, fs_path = resolve_filesystem(spark, path)
    folder = fs_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    file_system.move(temp_path, fs_path)


def _get_default_fs(spark: SparkSession) -> str:
    if spark.sparkContext not in _default_fs_cache:
        _default_fs_cache[spark.sparkContext] = (
            spark.sql("SET fs.defaultFS").collect()[0].value
        )
    return _default_fs_cache[spark.sparkContext]


@cache
def _open_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")
