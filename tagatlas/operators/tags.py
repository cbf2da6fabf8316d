"""Extract, normalize and count photo tags. See :mod:`tagatlas.functions.tags` for the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, split

from tagatlas.functions.tags import decoded_again, folded
from tagatlas.functions.text import is_blank, decode_url


def tagged_photos(photos: DataFrame) -> DataFrame:
    """Keep the photos whose tag field is neither null nor empty."""
    return photos.filter(col("user_tags") != "")


def decode_tags(photos: DataFrame) -> DataFrame:
    """URL-decode the whole tag field. One malformed escape makes it null, so the photo loses all its tags."""
    return photos.withColumn("user_tags", decode_url(col("user_tags")))


def explode_tags(photos: DataFrame) -> DataFrame:
    """Explode the decoded tag field into one row per non-empty ``tag``, keeping duplicates."""
    raw_tags = photos.withColumn("tag", explode(split("user_tags", ","))).drop(
        "user_tags"
    )
    return raw_tags.filter(col("tag") != "")


def normalize_tags(raw_tags: DataFrame) -> DataFrame:
    """Drop blank tags, then trim, lowercase and decode the rest a second time."""
    tag = col("tag")
    return (
        raw_tags.filter(~is_blank(tag))
        .withColumn("tag", folded(tag))
        .withColumn("tag", decoded_again(tag))
    )


def tag_occurrences(photos: DataFrame) -> DataFrame:
    """Explode the encoded tag field into one row per normalized ``tag``, keeping duplicates."""
    return normalize_tags(explode_tags(decode_tags(tagged_photos(photos))))


def count_tags(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each tag per group, as ``cnt``."""
    return occurrences.groupBy(*group_cols, "tag").agg(count("*").alias("cnt"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts per country and tag. Null and empty tags are dropped; zero and negative totals are kept."""
    return (
        counts.filter(col("tag") != "")
        .groupBy("country", "tag")
        .agg(F.sum("cnt").alias("cnt"))
    )
