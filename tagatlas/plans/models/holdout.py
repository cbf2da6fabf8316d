"""Train/holdout split of the photos, and evaluation reporting on the holdout set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tagatlas.sinks.tables import write_table

logger = logging.getLogger(__name__)

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate that holds out every fifth photo id, so all versions of a photo are in the same split."""
    return col("photo_id") % NUM_FOLDS == 0


def write_evaluation_report(metrics: DataFrame, model_dir: str) -> None:
    """Write a single row of evaluation metrics to ``report`` in the model directory, and log it."""
    logger.info(
        "Held-out quality: %s",
        write_table(metrics, f"{model_dir}/report").first().asDict(),
    )
