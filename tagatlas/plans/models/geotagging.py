"""Infer where a photo was taken from its tags.

Both models use weighted voting. In training, a tag gets a vote for every location that accounts for
at least ``MIN_SHARE`` of its occurrences. The weight is the square of that share, so one
location-specific tag outweighs several widespread ones. The prediction is the location with the
highest total. Votes and coordinates are summed as integers, so identical tags give identical
predictions regardless of Spark's aggregation order.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    mode,
    monotonically_increasing_id,
    percentile_approx,
    rint,
    size,
    when,
)

from tagatlas.functions.geo import is_valid_point, length, grid_cell_columns
from tagatlas.functions.tags import parse_distinct_tags
from tagatlas.operators.cooccurrence import members
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.tags import tagged_photos
from tagatlas.plans.inputs import load_located_photos
from tagatlas.plans.models.holdout import is_held_out, write_evaluation_report
from tagatlas.sinks.tables import write_table
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

# Maximum vote weight, reached by a very frequent tag that occurs in a single location.
VOTE_SCALE = 1_000
# Locations below this share of a tag's occurrences carry too little signal and are dropped.
MIN_SHARE = 0.1
# Added to a tag's total count so that rare tags get less weight than frequent ones.
SMOOTHING = 0.5
MICRODEGREES_PER_DEGREE = 1_000_000
CELL_COLUMNS = ["cell_x", "cell_y"]


def build_examples(photos: DataFrame, *label_cols: str | Column) -> DataFrame:
    """Materialize the tagged rows with ``photo_id``, the label columns, ``tags`` and an ``example`` id."""
    examples = tagged_photos(photos).select(
        "photo_id",
        *label_cols,
        parse_distinct_tags(col("user_tags")).alias("tags"),
        monotonically_increasing_id().alias("example"),
    )
    return materialize(examples).filter(size("tags") > 0)


def _compute_tag_votes(
    train_df: DataFrame, location_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each tag's vote per location. Window partitions are bounded by the number of countries or cells."""
    share = col("uses") / (F.sum("uses").over(Window.partitionBy("tag")) + SMOOTHING)
    return (
        members(train_df)
        .groupBy("tag", *location_cols)
        .agg(count("*").alias("uses"), *extra_aggs)
        .withColumn("share", share)
        .filter(col("share") >= MIN_SHARE)
        .withColumn("vote", rint(VOTE_SCALE * F.pow("share", 2)).cast("bigint"))
        .drop("uses", "share")
    )


def _predict_by_vote(
    examples: DataFrame, votes: DataFrame, location_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return each example with its highest-voted location, or nulls if none of its tags has a vote."""
    passthrough_cols = [name for name in examples.columns if name != "tags"]
    example_votes = members(examples).join(votes, "tag", "left")
    vote_totals = example_votes.groupBy(*passthrough_cols, *location_cols).agg(
        F.sum("vote").alias("votes"), *extra_aggs
    )
    return top_k_per_group(
        vote_totals,
        ["example"],
        1,
        [desc_nulls_last("votes"), *map(asc, location_cols)],
    )


def train_country_model(train_df: DataFrame, model_dir: str) -> None:
    """Write the per-tag country ``votes``, and the most frequent country as the ``fallback``."""
    labelled = train_df.select("tags", col("country").alias("voted_country"))
    write_table(_compute_tag_votes(labelled, ["voted_country"]), f"{model_dir}/votes")
    write_table(
        train_df.agg(mode("country", deterministic=True).alias("country")),
        f"{model_dir}/fallback",
    )


def apply_country_model(examples: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``tags`` with ``predicted_country``, using the model stored in ``model_dir``."""
    spark = examples.sparkSession
    fallback = _load_fallback(spark, model_dir).country
    predictions = _predict_by_vote(
        examples, spark.read.parquet(f"{model_dir}/votes"), ["voted_country"]
    )
    predicted_country = coalesce("voted_country", lit(fallback)).alias(
        "predicted_country"
    )
    return predictions.select(
        *examples.drop("tags", "example").columns, predicted_country
    )


def train_location_model(train_df: DataFrame, model_dir: str) -> None:
    """Write ``votes`` and mean coordinates per tag and one-degree cell, and the median point as the ``fallback``."""
    mean_coords = [
        rint(avg(rint(col(axis) * MICRODEGREES_PER_DEGREE))).cast("bigint").alias(name)
        for axis, name in (("longitude", "micro_lon"), ("latitude", "micro_lat"))
    ]
    write_table(
        _compute_tag_votes(
            train_df.withColumns(grid_cell_columns()), CELL_COLUMNS, *mean_coords
        ),
        f"{model_dir}/votes",
    )
    median_coords = (
        coalesce(_median(col(axis)), lit(0.0)).alias(axis)
        for axis in ("longitude", "latitude")
    )
    write_table(train_df.agg(*median_coords), f"{model_dir}/fallback")


def apply_location_model(examples: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``tags`` with ``est_lon`` and ``est_lat``, the vote-weighted mean point in the highest-voted cell."""
    spark = examples.sparkSession
    fallback = _load_fallback(spark, model_dir)
    weighted_means = [
        expr(
            f"sum(vote * micro_{axis}) / sum(vote) / {MICRODEGREES_PER_DEGREE} AS est_{axis}"
        )
        for axis in ("lon", "lat")
    ]
    return _predict_by_vote(
        examples,
        spark.read.parquet(f"{model_dir}/votes"),
        CELL_COLUMNS,
        *weighted_means,
    ).select(
        *examples.drop("tags", "example").columns,
        coalesce("est_lon", lit(fallback.longitude)).alias("est_lon"),
        coalesce("est_lat", lit(fallback.latitude)).alias("est_lat"),
    )


def _load_fallback(spark: SparkSession, model_dir: str) -> Row:
    return spark.read.parquet(f"{model_dir}/fallback").first()


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def predict_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the country model on tags and predict the country of held-out and unlabelled photos."""
    model_dir = resolve_output_folder(spark, output, "predict_country")
    examples = build_examples(load_located_photos(spark, data_dir, "left"), "country")
    is_training = col("country").isNotNull() & ~is_held_out()
    train_country_model(examples.filter(is_training), model_dir)
    predictions = write_table(
        apply_country_model(examples.filter(~is_training), model_dir),
        f"{model_dir}/predictions",
    )

    def accuracy(prediction: Column) -> Column:
        return avg((col("country") == prediction).cast("int"))

    metrics = predictions.agg(
        count("country").alias("held_out"),
        accuracy(col("predicted_country")).alias("accuracy"),
        accuracy(lit(_load_fallback(spark, model_dir).country)).alias(
            "commonest_label_accuracy"
        ),
    )
    write_evaluation_report(metrics, model_dir)
    return predictions


def estimate_location(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the location model on tags and estimate coordinates for held-out and unlabelled photos."""
    model_dir = resolve_output_folder(spark, output, "estimate_location")
    valid_coords = (
        when(is_valid_point(), col(axis)).alias(axis)
        for axis in ("longitude", "latitude")
    )
    examples = build_examples(load_table(spark, data_dir, "photos"), *valid_coords)
    is_training = col("longitude").isNotNull() & ~is_held_out()
    train_location_model(examples.filter(is_training), model_dir)
    estimates = write_table(
        apply_location_model(examples.filter(~is_training), model_dir),
        f"{model_dir}/predictions",
    )

    def median_error(longitude: Column | float, latitude: Column | float) -> Column:
        return _median(length(col("longitude") - longitude, col("latitude") - latitude))

    metrics = estimates.agg(
        count("longitude").alias("held_out"),
        median_error(col("est_lon"), col("est_lat")).alias("median_error"),
        median_error(*_load_fallback(spark, model_dir)).alias(
            "constant_answer_median_error"
        ),
    )
    write_evaluation_report(metrics, model_dir)
    return estimates
