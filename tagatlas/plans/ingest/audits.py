"""Data quality checks for the tag jobs' inputs, intended to precede a large run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tagatlas.functions.tags import tag_spellings
from tagatlas.operators.boxes import assign_country, count_overlaps
from tagatlas.sinks.tables import write_table
from tagatlas.sinks.text import write_boxes
from tagatlas.sources import boxes as box_source
from tagatlas.sources.photos import (
    GEOTAG_FIELDS,
    has_min_fields,
    raw_field,
    split_fields,
    typed_field,
)
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

# Outcomes that indicate a malformed line, as opposed to a valid record with nothing to count.
MALFORMED_OUTCOMES = ("short_row", "bad_coordinates", "bad_escape")


def classify_photo_lines(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Annotate each raw photo line with its ``outcome`` in the tag jobs and its number of tag ``occurrences``."""
    parsed = struct(
        has_min_fields().alias("is_record"),
        ((raw_field("longitude") == "") | (raw_field("latitude") == "")).alias(
            "lacks_coordinate"
        ),
        *(typed_field(name) for name in GEOTAG_FIELDS),
    )
    records = split_fields(lines).select(*lines.columns, inline(array(parsed)))
    n_tags = when(
        col("country").isNotNull(), array_size(tag_spellings(col("user_tags")))
    )
    outcome = expr("""CASE WHEN line = '' THEN 'empty_line'
                WHEN NOT is_record THEN 'short_row'
                WHEN lacks_coordinate THEN 'no_coordinates'
                WHEN longitude IS NULL OR latitude IS NULL THEN 'bad_coordinates'
                WHEN country IS NULL THEN 'no_country'
                WHEN user_tags IS NULL THEN 'no_tags'
                WHEN n_tags IS NULL THEN 'bad_escape'
                WHEN n_tags = 0 THEN 'no_usable_tag'
                ELSE 'counted' END""")
    return (
        assign_country(records, boxes, "left")
        .withColumn("n_tags", n_tags)
        .select(
            *lines.columns,
            outcome.alias("outcome"),
            coalesce("n_tags", lit(0)).alias("occurrences"),
        )
    )


def audit_photo_lines(
    lines: DataFrame, boxes: DataFrame, quarantine_path: str
) -> DataFrame:
    """Count lines and tag occurrences per file and outcome, and quarantine the malformed lines.

    The dump is scanned once: malformed lines are part of the grouping key, so they survive the aggregation.
    In the quarantine table, ``n_lines`` exceeds 1 only for input rows that are exact duplicates.
    """
    rejected = when(col("outcome").isin(*MALFORMED_OUTCOMES), struct(*lines.columns))
    outcome_counts = materialize(
        classify_photo_lines(lines, boxes)
        .groupBy("file_name", "outcome", rejected.alias("rejected"))
        .agg(count("*").alias("n_lines"), F.sum("occurrences").alias("occurrences"))
    )
    write_table(
        outcome_counts.filter("rejected IS NOT NULL").select(
            "rejected.*", "outcome", "n_lines"
        ),
        quarantine_path,
    )
    return outcome_counts.groupBy("file_name", "outcome").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("occurrences").alias("occurrences")
    )


def describe_boxes(boxes: DataFrame) -> DataFrame:
    """Return each box's ``shape``, whether it contains its centre, and how many other boxes it overlaps."""
    return boxes.join(count_overlaps(boxes), "ordinal", "left").selectExpr(
        "ordinal",
        "country",
        """CASE WHEN min_lon > max_lon OR min_lat > max_lat THEN 'inverted'
                WHEN min_lon = max_lon AND min_lat = max_lat THEN 'point'
                ELSE 'area' END AS shape""",
        "centre_lon BETWEEN min_lon AND max_lon AND centre_lat BETWEEN min_lat AND max_lat AS centre_inside",
        "coalesce(n_overlaps, 0) AS n_overlaps",
    )


def photo_line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report why the tag jobs drop lines from each raw dump file, and quarantine the malformed lines."""
    lines = load_table(spark, data_dir, "photo_lines")
    boxes = load_table(spark, data_dir, "country_boxes")
    return audit_photo_lines(
        lines, boxes, resolve_output_folder(spark, output, "photo_line_audit")
    )


def load_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the boxes as the jobs' input CSV, reload it with the jobs' reader, and report quality checks per box."""
    folder = resolve_output_folder(spark, output, "load_regions")
    write_boxes(load_table(spark, data_dir, "country_boxes"), folder)
    return describe_boxes(box_source.load_regions(spark, folder))
