"""Suggest additional tags for a photo based on its existing tags.

The model consists of a tag vocabulary, where a tag's id is its popularity rank, and pairwise
association rules with their confidence. A candidate's score is the total confidence of the rules
that lead to it from the photo's tags. Any remaining slots are filled with popular tags.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lit, struct

from tagatlas.operators.cooccurrence import tag_baskets, tag_pairs, with_names
from tagatlas.operators.joins import broadcast_if_small, join_aggregate
from tagatlas.operators.ordering import with_positions
from tagatlas.operators.ranking import DEFAULT_K, ranking_order, top_k_per_group
from tagatlas.operators.sizing import repartition_by_row_count
from tagatlas.operators.tags import tag_occurrences
from tagatlas.plans.models.holdout import (
    NUM_FOLDS,
    is_held_out,
    write_evaluation_report,
)
from tagatlas.sinks.tables import write_table
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

# Confidence is stored as integer thousandths, so sums are exact regardless of aggregation order.
CONFIDENCE_SCALE = 1_000
# A rule must hold for at least 5% of the photos that have its antecedent tag.
MIN_CONFIDENCE = 50


def _get_distinct_photo_tags(photos: DataFrame) -> DataFrame:
    return tag_occurrences(photos).select("photo_id", "tag").distinct()


def train_suggester(photos: DataFrame, model_dir: str) -> None:
    """Write the ``tags`` vocabulary, ranked by popularity, and the association ``rules``.

    Duplicate rows of a photo count once. Pairs are generated separately for each version of a photo,
    so an id with many versions does not form a large group. Confidence is capped so that multiple
    versions cannot push it above 100%.
    """
    tag_supports = (
        _get_distinct_photo_tags(photos).groupBy("tag").agg(count("*").alias("support"))
    )
    vocabulary = write_table(
        with_positions(tag_supports, ranking_order("support"), "id"),
        f"{model_dir}/tags",
    )
    rules = (
        tag_pairs(
            tag_baskets(photos.select("photo_id", "user_tags").distinct()), vocabulary
        )
        .groupBy("a", "b", "support_a", "support_b")
        .agg(F.sum("records").alias("together"))
        .selectExpr(
            "stack(2, a, b, support_a, b, a, support_b) AS (given, id, support)",
            "together",
        )
        .selectExpr(
            "given",
            "id",
            f"{CONFIDENCE_SCALE} * least(together, support) DIV (support + 1) AS confidence",
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )
    write_table(rules, f"{model_dir}/rules")


def suggest(input_tags: DataFrame, model_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the top K new tags for each photo, given distinct rows of ``photo_id`` and existing ``tag``.

    For a photo with n tags, the ``n + k`` most popular tags always include K that it does not have.
    """
    vocabulary, rules = (
        input_tags.sparkSession.read.parquet(f"{model_dir}/{table}")
        for table in ("tags", "rules")
    )
    input_tag_ids = materialize(
        input_tags.join(vocabulary, "tag").select("photo_id", "id")
    )
    rule_candidates = (
        input_tag_ids.toDF("photo_id", "given")
        .join(rules, "given")
        .select("photo_id", "id", "confidence")
    )
    popular_candidates = (
        input_tags.groupBy("photo_id")
        .count()
        .selectExpr("photo_id", f"explode(sequence(1, count + {k})) AS id")
    )
    # Input tags are unioned in with a null confidence, which marks them to be filtered out.
    candidates = rule_candidates.unionByName(
        popular_candidates.withColumn("confidence", lit(0))
    ).unionByName(input_tag_ids, allowMissingColumns=True)
    scored = (
        repartition_by_row_count(candidates, candidates.count(), "photo_id", "id")
        .groupBy("photo_id", "id")
        .agg(
            F.sum("confidence").alias("score"),
            every(col("confidence").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    ranked = top_k_per_group(scored, ["photo_id"], k, ranking_order("score", "id"))
    return with_names(ranked, vocabulary, tag="id").select("photo_id", "rnk", "tag")


def hold_out_one_tag(photos: DataFrame) -> DataFrame:
    """Return the distinct tags of photos with at least two, marking one as ``hidden`` based on the photo id."""
    indexed_tags = with_positions(
        _get_distinct_photo_tags(photos), ["photo_id", "tag"], "at"
    )
    index_ranges = indexed_tags.groupBy("photo_id").agg(
        F.min("at").alias("start"), count("*").alias("n_tags")
    )
    is_hidden = expr(f"at - start = pmod(photo_id DIV {NUM_FOLDS}, n_tags)").alias(
        "hidden"
    )
    return materialize(
        join_aggregate(
            indexed_tags, index_ranges.filter("n_tags >= 2"), "photo_id"
        ).select("photo_id", "tag", is_hidden)
    )


def compute_hit_rates(
    test_tags: DataFrame, suggestions: DataFrame, model_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute hidden-tag hit rates for the suggestions and a baseline of the K most popular non-input tags."""
    ranked_tags = test_tags.join(
        test_tags.sparkSession.read.parquet(f"{model_dir}/tags"), "tag", "left"
    )
    hidden_tags = ranked_tags.filter("hidden").join(
        broadcast_if_small(suggestions), ["photo_id", "tag"], "left"
    )
    per_photo = (
        join_aggregate(
            ranked_tags,
            hidden_tags.selectExpr("photo_id", "id AS hidden_place", "rnk"),
            "photo_id",
        )
        .groupBy(struct("photo_id"), "hidden_place", "rnk")
        .agg(expr("hidden_place - count_if(id < hidden_place) AS popular_rnk"))
    )
    return per_photo.selectExpr(
        "count(*) AS held_out",
        "try_divide(count(rnk), count(*)) AS hit_rate",
        f"try_divide(count_if(popular_rnk <= {k}), count(*)) AS popular_tags_hit_rate",
    )


def suggest_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the tag suggester and suggest ten tags for each held-out photo, with one of its tags hidden."""
    model_dir = resolve_output_folder(spark, output, "suggest_tags")
    photos = load_table(spark, data_dir, "photos")
    train_suggester(photos.filter(~is_held_out()), model_dir)
    test_tags = hold_out_one_tag(photos.filter(is_held_out()))
    suggestions = write_table(
        suggest(test_tags.filter("NOT hidden"), model_dir), f"{model_dir}/predictions"
    )
    write_evaluation_report(
        compute_hit_rates(test_tags, suggestions, model_dir), model_dir
    )
    return suggestions
