"""Tag cleaning stages, from the URL-encoded field to normalized tags, each exposed as a query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    min_by,
    posexplode,
    regexp_extract,
    split,
    struct,
)

from tagatlas.functions.tags import parse_tags
from tagatlas.functions.text import to_lowercase, trim_text, decode_url
from tagatlas.operators import tags
from tagatlas.plans.inputs import load_located_photos
from tagatlas.sources.tables import load_table

# namespace:predicate=value, split on the first equals sign and the first colon before it.
MACHINE_TAG_PATTERN = r"(?s)\A([^:=]+):([^=]+)=(.+)\z"


def explode_clean_tags(photos: DataFrame) -> DataFrame:
    """Return one row per normalized tag, with its 1-based position among the photo's tags."""
    exploded = photos.select(
        "photo_id", posexplode(parse_tags(col("user_tags"))).alias("pos", "tag")
    )
    return exploded.withColumn("pos", col("pos") + 1)


def find_spelling_variants(photos: DataFrame) -> DataFrame:
    """Return the tags that have multiple raw spellings, each with its most frequent spelling.

    Spellings are aggregated first so that each distinct value is normalized only once.
    """
    raw_tags = tags.explode_tags(tags.decode_tags(tags.tagged_photos(photos)))
    spellings = tags.normalize_tags(
        tags.count_tags(raw_tags).withColumn("spelling", col("tag"))
    )
    return (
        spellings.groupBy("tag")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("spellings"),
            min_by("spelling", struct(-col("cnt"), "spelling")).alias("top_spelling"),
            F.max("cnt").alias("top_cnt"),
        )
        .filter(col("spellings") >= 2)
    )


def count_machine_tags(located_photos: DataFrame) -> DataFrame:
    """Count occurrences and distinct values by country and lowercased namespace and predicate, skipping malformed tags."""
    raw_tags = located_photos.filter(col("machine_tags") != "").select(
        "country", explode(split(decode_url(col("machine_tags")), ",")).alias("piece")
    )
    namespace, predicate, value = (
        regexp_extract("piece", MACHINE_TAG_PATTERN, group_idx)
        for group_idx in (1, 2, 3)
    )
    return (
        raw_tags.withColumn("piece", trim_text(col("piece")))
        .filter(col("piece").rlike(MACHINE_TAG_PATTERN))
        .groupBy(
            "country",
            to_lowercase(namespace).alias("namespace"),
            to_lowercase(predicate).alias("predicate"),
        )
        .agg(count("*").alias("cnt"), count_distinct(value).alias("distinct_values"))
    )


def _load_tag_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "photos").select("photo_id", "user_tags")


def tagged_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photos that have a tag field, with that field still URL-encoded."""
    return tags.tagged_photos(_load_tag_fields(spark, data_dir))


def decode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photos whose tag field can be decoded, with the decoded field."""
    return tags.tagged_photos(tags.decode_tags(tagged_photos(spark, data_dir)))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each decoded tag field into one row per raw tag."""
    return tags.explode_tags(tags.decode_tags(tagged_photos(spark, data_dir)))


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each photo's tag field into normalized tags, one row per occurrence."""
    return explode_clean_tags(tagged_photos(spark, data_dir))


def tag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that were merged from multiple spellings, with the spelling to display."""
    return find_spelling_variants(_load_tag_fields(spark, data_dir))


def machine_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the structured machine tags of each country by namespace and predicate."""
    return count_machine_tags(load_located_photos(spark, data_dir))
