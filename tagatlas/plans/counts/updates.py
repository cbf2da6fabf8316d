"""Incrementally update the stored catalogue and tag counts from a new raw dump.

Each update commits one atomic version of a keyed table, so an interrupted run is safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagatlas.operators.boxes import assign_country
from tagatlas.operators.joins import join_aggregate
from tagatlas.operators.tags import count_tags, merge_counts, tag_occurrences
from tagatlas.plans.inputs import extract_located_tags, load_located_tags
from tagatlas.sources.photos import GEOTAG_FIELDS, read_photos
from tagatlas.sources.tables import PHOTO_FIELDS, PHOTO_SCHEMA, load_table
from tagatlas.storage.count_table import open_count_table, compute_updated_totals
from tagatlas.storage.keyed_table import KeyedTable
from tagatlas.storage.scratch import materialize, resolve_output_folder


def summarize_dump_ids(dump: DataFrame, photos: DataFrame) -> DataFrame:
    """Materialize the dump's valid ids with ``versions``, ``last_line`` and whether they exist in ``photos``.

    Merges are planned on this narrow table. Most ids in a dump are new and unique, so the few
    that must be joined to the wide tables can often be broadcast.
    """
    records = read_photos(dump, ["photo_id"]).filter(col("photo_id").isNotNull())
    id_summary = records.groupBy("photo_id").agg(
        count("*").alias("versions"), F.max("line_id").alias("last_line")
    )
    existing_ids = (
        photos.select("photo_id").distinct().withColumn("is_known", lit(True))
    )
    return materialize(
        id_summary.join(existing_ids, "photo_id", "left").fillna(False, "is_known")
    )


def get_latest_records(
    dump: DataFrame, id_summary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of the latest record for each id in the dump."""
    records = read_photos(dump, columns).filter(col("photo_id").isNotNull())
    with_last_line = join_aggregate(
        records, id_summary.filter(col("versions") > 1), "photo_id", "left"
    )
    return with_last_line.filter("last_line IS NULL OR last_line = line_id").select(
        *columns
    )


def upsert_dump(catalogue: KeyedTable, photos: DataFrame, dump: DataFrame) -> DataFrame:
    """Upsert the dump's latest record for each id into the catalogue, replacing all rows with that id.

    A new catalogue is initialized from ``photos``; later upserts write only the dump's records.
    Returns the dump's ids with their ``origin``: replaced or inserted, relative to ``photos``.
    """
    id_summary = summarize_dump_ids(dump, photos)
    records = get_latest_records(dump, id_summary, list(PHOTO_FIELDS))
    if catalogue.next_number() > 0:
        catalogue.update(records)
    else:
        catalogue.replace(
            join_aggregate(
                photos, id_summary.filter("is_known"), "photo_id", "left_anti"
            ).unionByName(records)
        )
    return id_summary.selectExpr(
        "photo_id", "if(is_known, 'replaced', 'inserted') AS origin"
    )


def add_dump_counts(counts: KeyedTable, dump: DataFrame, boxes: DataFrame) -> None:
    """Add the dump's tag counts to the stored counts, skipping files that were already ingested."""
    dump_files = dump.select("file_name").distinct()
    new_files = materialize(
        dump_files.join(counts.sources().toDF("file_name"), "file_name", "left_anti")
    )
    if not new_files.isEmpty():
        deltas = count_tags(
            extract_located_tags(dump.join(new_files, "file_name", "left_semi"), boxes),
            "country",
        )
        counts.update(
            compute_updated_totals(counts, materialize(deltas)), sources=new_files
        )


def apply_count_deltas(
    counts: KeyedTable,
    photos: DataFrame,
    dump: DataFrame,
    boxes: DataFrame,
    dump_name: str,
) -> None:
    """Update the stored tag counts of ``photos`` to reflect an upsert of the dump.

    Only photos in the dump are geocoded and parsed: their old versions are subtracted and their new
    versions added. (country, tag) pairs that reach zero are deleted. Idempotent per ``dump_name``.
    """
    if not counts.sources().filter(col("source") == dump_name).isEmpty():
        return
    id_summary = summarize_dump_ids(dump, photos)
    new_records = get_latest_records(dump, id_summary, ["photo_id", *GEOTAG_FIELDS])
    old_records = join_aggregate(
        photos, id_summary.filter("is_known"), "photo_id", "left_semi"
    ).select(new_records.columns)
    changes = new_records.withColumn("cnt", lit(1)).unionByName(
        old_records.withColumn("cnt", lit(-1))
    )
    deltas = merge_counts(tag_occurrences(assign_country(changes, boxes))).filter(
        col("cnt") != 0
    )
    totals = materialize(compute_updated_totals(counts, materialize(deltas)))
    counts.update(
        totals.filter(col("cnt") != 0),
        deleted=totals.filter(col("cnt") == 0),
        sources=counts.spark.range(0, 1, numPartitions=1).select(lit(dump_name)),
    )


def _get_initial_and_current_counts(counts: KeyedTable) -> DataFrame:
    """Return ``old_cnt`` from the table's first version and ``new_cnt`` from its latest, with 0 for missing keys."""
    initial_counts = counts.read(as_of=0).withColumnRenamed("cnt", "old_cnt")
    return initial_counts.join(
        counts.read().withColumnRenamed("cnt", "new_cnt"), counts.key, "full"
    ).fillna(0)


def upsert_photos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw dump into the stored catalogue by id, and return each row with its origin."""
    photos = load_table(spark, data_dir, "photos")
    dump = load_table(spark, data_dir, "photo_lines")
    catalogue = KeyedTable(
        spark,
        resolve_output_folder(spark, output, "upsert_photos"),
        PHOTO_SCHEMA,
        ["photo_id"],
    )
    origins = upsert_dump(catalogue, photos, dump)
    return (
        catalogue.read()
        .join(origins, "photo_id", "left")
        .fillna("kept", "origin")
        .select(
            "photo_id",
            "user_nsid",
            "date_uploaded",
            "user_tags",
            "longitude",
            "latitude",
            "origin",
        )
    )


def add_dump_to_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the merged tag counts, ingest each dump file exactly once, and return stored, added and total counts."""
    counts = open_count_table(
        spark, resolve_output_folder(spark, output, "add_dump_to_counts")
    )
    if counts.next_number() == 0:
        counts.replace(merge_counts(load_table(spark, data_dir, "tag_tallies")))
    add_dump_counts(
        counts,
        load_table(spark, data_dir, "photo_lines"),
        load_table(spark, data_dir, "country_boxes"),
    )
    return _get_initial_and_current_counts(counts).selectExpr(
        "country",
        "tag",
        "old_cnt AS stored_cnt",
        "new_cnt - old_cnt AS added_cnt",
        "new_cnt AS cnt",
    )


def recount_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the catalogue's tag counts, apply the raw dump's edits, and return the counts that changed."""
    counts = open_count_table(
        spark, resolve_output_folder(spark, output, "recount_after_edits")
    )
    if counts.next_number() == 0:
        counts.replace(count_tags(load_located_tags(spark, data_dir), "country"))
    photos, dump, boxes = (
        load_table(spark, data_dir, name)
        for name in ("photos", "photo_lines", "country_boxes")
    )
    apply_count_deltas(counts, photos, dump, boxes, dump_name="photo_lines")
    return _get_initial_and_current_counts(counts).filter(
        col("old_cnt") != col("new_cnt")
    )
