"""Cluster photo locations into world regions with k-means.

Lloyd's algorithm is implemented here, with one aggregation per iteration, because MLlib's version
supports neither custom initial centres nor an error-based stopping criterion. Initializing from the
densest grid cells makes the result deterministic and never worse than that baseline. Only the
centres are collected to the driver.
"""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor

from tagatlas.functions.geo import is_valid_point
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize

Point = tuple[float, float]

NUM_CLUSTERS = 50
SEED_CELL_DEGREES = 10
# Convergence tolerance: stop when updating the centres would reduce the error by less than this fraction.
MIN_IMPROVEMENT = 0.001
MAX_ITERATIONS = 200

_CENTROID_EXPRS = (
    "sum(longitude * count) / sum(count) AS mean_lon",
    "sum(latitude * count) / sum(count) AS mean_lat",
)


def cluster_places(
    photos: DataFrame, k: int = NUM_CLUSTERS, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Return K centres (one per distinct valid point if fewer), each with its row count and squared error."""
    points = materialize(
        photos.filter(is_valid_point()).groupBy("longitude", "latitude").count()
    )
    first_points = points.select("longitude", "latitude").take(k + 1)
    centres = (
        sorted(map(tuple, first_points))
        if len(first_points) <= k
        else _fit_kmeans(points, k, min_improvement)
    )
    # With no valid points, a placeholder centre produces the empty result.
    return _summarize_clusters(points, centres or [(0.0, 0.0)]).drop(
        "mean_lon", "mean_lat"
    )


def _fit_kmeans(points: DataFrame, k: int, min_improvement: float) -> list[Point]:
    """Iterate until convergence. Updating centres and reseeding empty clusters both reduce the error."""
    centres = _init_centres_from_densest_cells(points, k)
    prev_error = float("inf")
    for _ in range(MAX_ITERATIONS):
        centres = sorted(
            {
                *centres,
                *_find_highest_error_points(points, centres, k - len(set(centres))),
            }
        )
        clusters = _summarize_clusters(points, centres).collect()
        error = sum(cluster.sq_error for cluster in clusters)
        improvement = sum(
            cluster.records
            * math.dist(
                (cluster.centre_lon, cluster.centre_lat), _get_centroid(cluster)
            )
            ** 2
            for cluster in clusters
        )
        if len(clusters) == k and (
            improvement <= min_improvement * error or error >= prev_error
        ):
            return centres
        centres = [_get_centroid(cluster) for cluster in clusters]
        prev_error = error
    raise RuntimeError(f"The centres did not settle in {MAX_ITERATIONS} steps.")


def _get_centroid(row: Row) -> Point:
    return row.mean_lon, row.mean_lat


def _init_centres_from_densest_cells(points: DataFrame, k: int) -> list[Point]:
    x, y = (floor(col(axis) / SEED_CELL_DEGREES) for axis in ("longitude", "latitude"))
    cells = points.groupBy(x.alias("x"), y.alias("y")).agg(
        F.sum("count").alias("records"), *map(expr, _CENTROID_EXPRS)
    )
    return [
        _get_centroid(cell) for cell in cells.orderBy(desc("records"), "x", "y").take(k)
    ]


def _find_highest_error_points(
    points: DataFrame, centres: list[Point], n: int
) -> list[Point]:
    """Return the n points that contribute most to the error, to seed additional centres."""
    if n == 0:
        return []
    highest_error_points = (
        _assign_clusters(points, centres)
        .orderBy(desc("sq_error"), "longitude", "latitude")
        .take(n)
    )
    return [(point.longitude, point.latitude) for point in highest_error_points]


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add each point's nearest centre (the first one on ties) and its squared error weighted by row count.

    The coordinates are made non-nullable, which keeps the generated code small enough for the JIT.
    """
    sq_distances_sql = ", ".join(
        f"pow(ifnull(longitude, 0) - {lon!r}d, 2) + pow(ifnull(latitude, 0) - {lat!r}d, 2)"
        for lon, lat in centres
    )
    centres_sql = ", ".join(
        f"({lon!r}d AS centre_lon, {lat!r}d AS centre_lat)" for lon, lat in centres
    )
    return (
        points.selectExpr("*", f"array({sq_distances_sql}) AS squares")
        .selectExpr(
            "*", "int(array_position(squares, array_min(squares))) - 1 AS cluster_id"
        )
        .selectExpr(
            "*",
            "count * squares[cluster_id] AS sq_error",
            f"array({centres_sql})[cluster_id] AS centre",
        )
        .drop("squares")
    )


def _summarize_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    return (
        _assign_clusters(points, centres)
        .groupBy("cluster_id", "centre.centre_lon", "centre.centre_lat")
        .agg(
            F.sum("count").alias("records"),
            F.sum("sq_error").alias("sq_error"),
            *map(expr, _CENTROID_EXPRS),
        )
    )


def place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster photo locations into 50 world regions, as an alternative to country bounding boxes."""
    return cluster_places(load_table(spark, data_dir, "photos"))
