"""Top tags in the catalogue, ranked by several different metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    row_number,
    when,
)

from tagatlas.operators import ranking
from tagatlas.operators.joins import join_aggregate
from tagatlas.operators.ranking import (
    DEFAULT_K,
    ranking_order,
    top_k_per_group,
    top_tags,
)
from tagatlas.operators.tags import count_tags, tag_occurrences
from tagatlas.plans.inputs import load_located_photos, load_located_tags

WORLDWIDE_TOP_K = 100
EXAMPLES_PER_TAG = 3


def rank_by_owners(occurrences: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each country's top K tags by distinct owner count."""
    tag_counts = occurrences.groupBy("country", "tag").agg(
        count_distinct("user_nsid").alias("owners"), count("*").alias("cnt")
    )
    ranked = top_k_per_group(tag_counts, ["country"], k, ranking_order("owners"))
    return ranked.select("country", "rnk", "tag", "owners", "cnt")


def rank_worldwide(occurrences: DataFrame, k: int = WORLDWIDE_TOP_K) -> DataFrame:
    """Return the global top K tags, with their counts of located occurrences and distinct countries."""
    located_cnt = when(col("country").isNotNull(), col("cnt")).otherwise(0)
    tag_counts = (
        count_tags(occurrences, "country")
        .groupBy("tag")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum(located_cnt).alias("located_cnt"),
            count("country").alias("countries"),
        )
    )
    top_k = tag_counts.orderBy(*ranking_order()).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*ranking_order())).cast("bigint").alias("rnk"),
        "*",
    )


def rank_by_audience(located_photos: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank each country's tags for locals and for visitors. An owner's home country is where they have most photos."""
    owner_country_counts = located_photos.groupBy("user_nsid", "country").agg(
        count("*").alias("cnt")
    )
    home_countries = top_k_per_group(
        owner_country_counts, ["user_nsid"], 1, ranking_order(name="country")
    )
    with_home = join_aggregate(
        located_photos,
        home_countries.select("user_nsid", col("country").alias("home")),
        "user_nsid",
    )
    audience = when(col("country") == col("home"), "local").otherwise("visitor")
    return top_tags(
        tag_occurrences(with_home.withColumn("audience", audience)),
        ["country", "audience"],
        k,
    )


def select_example_photos(
    occurrences: DataFrame, k: int = DEFAULT_K, examples_per_tag: int = EXAMPLES_PER_TAG
) -> DataFrame:
    """Return the most recently uploaded distinct photos for each country's top tags."""
    group_cols = ["country", "rnk", "tag"]
    ranked_tags = top_tags(occurrences, ["country"], k).select(*group_cols)
    candidates = (
        join_aggregate(occurrences, ranked_tags, ["country", "tag"])
        .groupBy(*group_cols, "photo_id")
        .agg(F.max("date_uploaded").alias("date_uploaded"))
    )
    newest_first = [desc_nulls_last("date_uploaded"), desc("photo_id")]
    latest_photos = top_k_per_group(
        candidates, group_cols, examples_per_tag, newest_first, "example_no"
    )
    return latest_photos.select(
        *group_cols, col("example_no").cast("int"), "photo_id", "date_uploaded"
    )


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's exact top ten tags as a single ordered list."""
    return ranking.ranked_lists(
        top_tags(load_located_tags(spark, data_dir), ["country"])
    )


def top_tags_by_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's tags by distinct owners, so bulk uploaders cannot dominate the ranking."""
    return rank_by_owners(load_located_tags(spark, data_dir))


def global_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 tags worldwide, with how many of their occurrences the country rankings cover."""
    return rank_worldwide(tag_occurrences(load_located_photos(spark, data_dir, "left")))


def distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's ten most distinctive tags by TF-IDF, which downweights tags used everywhere."""
    counts = count_tags(load_located_tags(spark, data_dir), "country")
    return ranking.top_k_by_tfidf(
        counts, group="country", item="tag", spread="countries"
    )


def local_and_visitor_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top tags of locals and visitors in each country."""
    return rank_by_audience(load_located_photos(spark, data_dir))


def top_tag_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most recently uploaded photos for each of a country's top ten tags."""
    return select_example_photos(load_located_tags(spark, data_dir))
