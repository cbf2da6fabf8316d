"""A versioned Parquet table with atomic upserts and deletes by key."""

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from tagatlas.session import get_shuffle_partitions
from tagatlas.storage import files

KEY_BUCKETS_SETTING = "spark.tagatlas.keyBuckets"
MIN_KEY_BUCKETS, PARTITIONS_PER_BUCKET = 16, 8
BUCKET_COLUMN = "key_bucket"


class VersionManifest(NamedTuple):
    """The contents of a table version: each bucket's data folders, oldest first, and the folders of source names."""

    bucket_by: str | None
    buckets: dict[str, list[str]]
    sources: list[str]


def hash_bucket_expr(spark: SparkSession, *columns: str) -> str:
    """Return a SQL expression that hashes the key columns into ``spark.tagatlas.keyBuckets`` buckets.

    By default the bucket count is derived from the session's number of shuffle partitions.
    """
    default = max(
        MIN_KEY_BUCKETS, get_shuffle_partitions(spark) // PARTITIONS_PER_BUCKET
    )
    return f"pmod(xxhash64({', '.join(columns)}), {int(spark.conf.get(KEY_BUCKETS_SETTING, str(default)))})"


class KeyedTable:
    """A versioned table stored under ``root``, supporting a single writer and concurrent readers.

    An update writes only the changed keys, to a new folder under ``data``. It is committed once a manifest
    under ``versions`` references that folder, so readers never see a partial update and an interrupted one
    can safely be retried. Files are never overwritten or deleted. Keys must not be null.

    ``bucket_by`` is an integer SQL expression over key columns and is fixed by the table's first write.
    Each bucket can be read independently, and is compacted independently after ``max_changes`` updates to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = list(key)
        self.bucket_by = bucket_by
        self.max_changes = max_changes
        self._known_versions = 0

    def next_number(self) -> int:
        """Return the next version number, or 0 if the table has not been written yet.

        Uses exponential search from the last known version to avoid listing the folder.
        """
        step = 1
        while step:
            if files.exists(
                self.spark, self._version_file(self._known_versions + step - 1)
            ):
                self._known_versions, step = self._known_versions + step, 2 * step
            else:
                step //= 2
        return self._known_versions

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return a snapshot of the latest version, or of version ``as_of``. Later updates do not affect it."""
        latest = self.next_number() - 1
        return self._merge(
            self._version(
                latest if as_of is None else min(as_of, latest)
            ).buckets.values()
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of ``keys_df`` map to."""
        manifest = self._version(self.next_number() - 1)
        if not manifest.bucket_by or not manifest.buckets:
            return self._merge(manifest.buckets.values())
        bucket_rows = (
            keys_df.selectExpr(f"string({manifest.bucket_by})").distinct().collect()
        )
        return self._merge(
            manifest.buckets[bucket]
            for (bucket,) in bucket_rows
            if bucket in manifest.buckets
        )

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Add :data:`BUCKET_COLUMN` and repartition by it, so each bucket is processed by a single task.

        Grouping by that column and writing then need no further shuffle. Use only for buckets of bounded size.
        """
        bucket_by = self._version(self.next_number() - 1).bucket_by
        return df.withColumn(BUCKET_COLUMN, expr(bucket_by)).repartition(BUCKET_COLUMN)

    def sources(self) -> DataFrame:
        """Return the input names recorded by committed writes, in column ``source``."""
        return self._scan(
            "source string", self._version(self.next_number() - 1).sources
        )

    def superseded(self) -> list[str]:
        """List the data folders that only earlier versions need, for a retention job to delete."""
        version = self.next_number()
        manifest = self._version(version - 1)
        live = {
            folder.split("/")[0]
            for folder in chain(*manifest.buckets.values(), manifest.sources)
        }
        names = files.names_in(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{name}"
            for name in names
            if name not in live and int(name.split("-")[0]) < version
        ]

    def replace(self, df: DataFrame, sources: DataFrame | None = None) -> None:
        """Replace the table's contents with ``df`` and its recorded sources with ``sources``."""
        version = self._begin()
        manifest = self._version(version - 1)._replace(buckets={}, sources=[])
        self._commit(version, manifest, df.withColumn("_deleted", lit(False)), sources)

    def update(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        sources: DataFrame | None = None,
        whole_buckets: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys, and delete the keys in ``deleted``.

        ``sources`` names the update's inputs and is committed atomically with it.
        With ``whole_buckets``, ``df`` overwrites every bucket it has rows for, so reading those needs no merge.
        """
        version = self._begin()
        changes_df = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            version, self._version(version - 1), changes_df, sources, whole_buckets
        )

    def _begin(self) -> int:
        version = self.next_number()
        if version == 0 and set(files.names_in(self.spark, self.root)) - {
            "data",
            "versions",
        }:
            raise FileExistsError(
                f"{self.root} holds other files than those of a stored table"
            )
        return version

    def _commit(
        self,
        version: int,
        manifest: VersionManifest,
        df: DataFrame,
        sources: DataFrame | None,
        whole_buckets: bool = False,
    ) -> None:
        for bucket, folder in self._write(version, df, manifest.bucket_by).items():
            existing_folders = [] if whole_buckets else manifest.buckets.get(bucket, [])
            manifest.buckets[bucket] = [*existing_folders, folder]
        if to_compact := [
            bucket
            for bucket, folders in manifest.buckets.items()
            if len(folders) > self.max_changes
        ]:
            merged = self._merge(
                manifest.buckets.pop(bucket) for bucket in to_compact
            ).withColumn("_deleted", lit(False))
            for bucket, folder in self._write(
                version, merged, manifest.bucket_by
            ).items():
                manifest.buckets[bucket] = [folder]

        if sources is not None:
            sources = sources.toDF("source")
            if len(manifest.sources) >= self.max_changes:
                sources = sources.union(self._scan("source string", manifest.sources))
                manifest.sources.clear()
            manifest.sources.append(_new_folder_name(version))
            sources.write.parquet(f"{self.root}/data/{manifest.sources[-1]}")

        if files.exists(self.spark, self._version_file(version)):
            raise RuntimeError(
                f"{self.root} has more than one writer: version {version} exists already"
            )
        files.write_text_atomically(
            self.spark, self._version_file(version), json.dumps(manifest._asdict())
        )

    def _write(
        self, version: int, df: DataFrame, bucket_by: str | None
    ) -> dict[str, str]:
        """Write ``df`` to a new data folder and return a mapping from each written bucket to its folder."""
        name = _new_folder_name(version)
        df = df.withColumn("_version", lit(version).cast("bigint"))
        path = f"{self.root}/data/{name}"
        if not bucket_by:
            df.write.parquet(path)
            return {"all": name}
        if BUCKET_COLUMN not in df.columns:
            df = df.withColumn(BUCKET_COLUMN, expr(bucket_by))
            # Rebalancing also splits large buckets across tasks, but needs AQE, which a stream's session disables.
            aqe_enabled = (
                df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            df = (
                df.hint("rebalance", BUCKET_COLUMN)
                if aqe_enabled
                else df.repartition(BUCKET_COLUMN)
            )
        df.sortWithinPartitions(BUCKET_COLUMN, *self.key).write.partitionBy(
            BUCKET_COLUMN
        ).parquet(path)
        folders = files.names_in(self.spark, path, f"{BUCKET_COLUMN}=")
        return {
            folder.removeprefix(f"{BUCKET_COLUMN}="): f"{name}/{folder}"
            for folder in folders
        }

    def _merge(self, buckets: Iterable[list[str]]) -> DataFrame:
        """Return the buckets' current rows by merging each base folder with its later delta folders."""
        buckets, columns = list(buckets), StructType.fromDDL(self.schema).names
        schema = f"{self.schema}, _deleted boolean, _version bigint"
        parts = [self._scan(schema, [folders[0] for folders in buckets])]
        if delta_folders := [folder for folders in buckets for folder in folders[1:]]:
            deltas = self._scan(schema, delta_folders)
            rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            parts = [
                parts[0].join(deltas, self.key, "left_anti"),
                deltas.withColumn("_age", rank).filter("_age = 1"),
            ]
        return reduce(
            DataFrame.union,
            (part.filter("NOT _deleted").select(columns) for part in parts),
        )

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.root}/data/{folder}" for folder in folders)
        )
        return df if folders else df.limit(0)

    def _version(self, version: int) -> VersionManifest:
        if version < 0:
            return VersionManifest(self.bucket_by, {}, [])
        return VersionManifest(
            **json.loads(files.read_text(self.spark, self._version_file(version)))
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"


def _new_folder_name(version: int) -> str:
    return f"{version:010d}-{uuid.uuid4().hex}"
