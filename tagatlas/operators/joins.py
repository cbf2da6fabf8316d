"""Join helpers that handle large inputs and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tagatlas.storage.scratch import materialize

BROADCAST_ROWS_CONFIG_KEY = "spark.tagatlas.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the row count is within the broadcast threshold.

    Counting stops at the threshold, which is configurable per session with ``spark.tagatlas.broadcastRows``.
    """
    return df.offset(
        int(
            df.sparkSession.conf.get(
                BROADCAST_ROWS_CONFIG_KEY, str(DEFAULT_BROADCAST_ROWS)
            )
        )
    ).isEmpty()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the threshold, and a sort-merge join hint otherwise.

    Use this for join inputs whose size the planner cannot estimate, such as the output of an explode.
    """
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that has one row per join key.

    The aggregate is materialized first, so Spark can broadcast it if its measured size is small. Otherwise
    it gets its own shuffle, which adaptive query execution (AQE) needs to split a skewed key. AQE still won't
    split the key if the result is next grouped by it; group by a struct that wraps the key instead.
    """
    return df.join(materialize(aggregate_df), on, how)
