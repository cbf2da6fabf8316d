"""Spatial joins between points and country bounding boxes.

Each box is indexed under every coarse grid cell it intersects, which turns each lookup into an
equi-join on the cell id. The index is broadcast when it is small, so points are never shuffled and
need no id; otherwise the same joins run as sort-merge joins. They also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from tagatlas.functions.geo import contains_point, distance_to_centre, distance_to_box
from tagatlas.operators.joins import broadcast_if_small
from tagatlas.storage.scratch import materialize

CELL_DEGREES = 5
_LAST_X = 180 // CELL_DEGREES
_LAST_Y = 90 // CELL_DEGREES


def _grid_index(coordinate: str, max_index: int) -> Column:
    """Return a coordinate's grid index, clamped to the border cells so the finite grid covers out-of-range values."""
    return expr(
        f"int(floor(least(greatest({coordinate} / {CELL_DEGREES}, -{max_index}), {max_index})))"
    )


def _cell_id(x: Column, y: Column) -> Column:
    return x * (2 * _LAST_Y + 1) + y


def _cell_id_at(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    return _cell_id(_grid_index(longitude, _LAST_X), _grid_index(latitude, _LAST_Y))


def _explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per grid cell it intersects, with columns ``cell`` and ``box`` (a struct)."""
    xs = sequence(_grid_index("min_lon", _LAST_X), _grid_index("max_lon", _LAST_X))
    ys = sequence(_grid_index("min_lat", _LAST_Y), _grid_index("max_lat", _LAST_Y))
    return (
        boxes.filter("min_lon <= max_lon AND min_lat <= max_lat")
        .select("*", explode(xs).alias("x"), explode(ys).alias("y"))
        .select(
            _cell_id(col("x"), col("y")).alias("cell"),
            struct(*boxes.columns).alias("box"),
        )
    )


def _join_on_cell(
    points: DataFrame, index: DataFrame, box_col: str, condition: Column, how: str
) -> DataFrame:
    """Join each point to the boxes in its cell that satisfy ``condition``, exposed as the struct column ``box_col``."""
    same_cell = col("_point_cell") == col("_box_cell")
    return (
        points.withColumn("_point_cell", _cell_id_at())
        .join(index.toDF("_box_cell", box_col), same_cell & condition, how)
        .drop("_point_cell", "_box_cell")
    )


def _competitor_is_nearer(competitor_distance: Column, box_distance: Column) -> Column:
    return when(
        expr("rival.ordinal < box.ordinal"), competitor_distance <= box_distance
    ).otherwise(competitor_distance < box_distance)


def _join_best_box(points: DataFrame, index: DataFrame, how: str) -> DataFrame:
    """Join each point to its containing boxes, then anti-join to keep only the one with the nearest centre."""
    candidates = _join_on_cell(points, index, "box", contains_point("box"), how)
    has_nearer_box = contains_point("rival") & _competitor_is_nearer(
        distance_to_centre("rival"), distance_to_centre("box")
    )
    return _join_on_cell(candidates, index, "rival", has_nearer_box, "left_anti")


def box_join(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per point and containing box, adding ``ordinal``, ``country`` and ``distance``."""
    matches = _join_on_cell(
        points,
        broadcast_if_small(_explode_box_cells(boxes)),
        "box",
        contains_point("box"),
        "inner",
    )
    return matches.select(
        *points.columns,
        "box.ordinal",
        "box.country",
        distance_to_centre("box").alias("distance"),
    )


def assign_country(
    points: DataFrame, boxes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``ordinal`` and ``country`` of the containing box whose stored centre is nearest.

    Ties are broken by the lowest ordinal. Unmatched points are dropped, or get nulls with
    ``how="left"``. Rows are never duplicated or merged.
    """
    best_matches = _join_best_box(
        points, broadcast_if_small(_explode_box_cells(boxes)), how
    )
    return best_matches.select("*", "box.ordinal", "box.country").drop("box")


def find_competing_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per point and containing box other than the one assigned to it.

    Adds the assigned ``country``, the other box's country as ``rival``, and ``tied`` for equal distances.
    """
    index = broadcast_if_small(_explode_box_cells(boxes))
    is_competitor = contains_point("rival") & expr("rival.ordinal != box.ordinal")
    return _join_on_cell(
        _join_best_box(points, index, "inner"), index, "rival", is_competitor, "inner"
    ).select(
        *points.columns,
        "box.country",
        col("rival.country").alias("rival"),
        (distance_to_centre("rival") == distance_to_centre("box")).alias("tied"),
    )


def with_nearest_box(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add the nearest box's ``country`` and its distance (``gap``) to valid points, with no distance limit.

    Distances are compared to nine decimal places, and ties are broken by the lowest ordinal.
    """
    index = broadcast_if_small(materialize(_candidate_boxes_by_cell(boxes)))
    candidates = _join_on_cell(points, index, "box", lit(True), "left").withColumn(
        "gap", distance_to_box("box")
    )
    has_nearer_box = _competitor_is_nearer(
        rint(distance_to_box("rival") * 1e9), rint(col("gap") * 1e9)
    )
    return _join_on_cell(
        candidates, index, "rival", has_nearer_box, "left_anti"
    ).select(*points.columns, "box.country", "gap")


def _candidate_boxes_by_cell(boxes: DataFrame) -> DataFrame:
    """Return, for each grid cell, the boxes that could be nearest to some point in it.

    Moving from a cell's centre to any point in it changes each distance by at most half the cell diagonal.
    A box whose distance from the centre exceeds the minimum by more than a full diagonal can therefore be pruned.
    """
    cell_diagonal = 1.42 * CELL_DEGREES
    distances = (
        boxes.select(
            struct(*boxes.columns).alias("box"),
            expr(f"explode(sequence(-{_LAST_X}, {_LAST_X})) AS x"),
            expr(f"explode(sequence(-{_LAST_Y}, {_LAST_Y})) AS y"),
        )
        .withColumn("longitude", expr(f"least((x + 0.5d) * {CELL_DEGREES}, 180)"))
        .withColumn("latitude", expr(f"least((y + 0.5d) * {CELL_DEGREES}, 90)"))
        .select(
            _cell_id(col("x"), col("y")).alias("cell"),
            "box",
            distance_to_box("box").alias("gap"),
        )
    )
    min_distances = distances.groupBy("cell").agg(F.min("gap").alias("best"))
    # Safe to broadcast: there is one row per cell, and the grid has a fixed size.
    return (
        distances.join(broadcast(min_distances), "cell")
        .filter(col("gap") <= col("best") + cell_diagonal)
        .select("cell", "box")
    )


def count_overlaps(boxes: DataFrame) -> DataFrame:
    """Return ``ordinal`` and ``n_overlaps`` for every box that intersects or touches another.

    A pair can share many cells, so it is counted only in the cell containing its intersection's lower-left corner.
    """
    cells = _explode_box_cells(boxes)
    intersects = expr(
        "cell = other_cell AND box.ordinal != other.ordinal"
        " AND box.min_lon <= other.max_lon AND other.min_lon <= box.max_lon"
        " AND box.min_lat <= other.max_lat AND other.min_lat <= box.max_lat"
    )
    corner_cell = _cell_id_at(
        "greatest(box.min_lon, other.min_lon)", "greatest(box.min_lat, other.min_lat)"
    )
    other_cells = broadcast_if_small(cells.toDF("other_cell", "other"))
    pairs = cells.join(other_cells, intersects & (col("cell") == corner_cell))
    return pairs.groupBy("box.ordinal").agg(count("*").alias("n_overlaps"))


def country_ids(df: DataFrame, boxes: DataFrame, on: str = "country") -> DataFrame:
    """Left-join the box columns on the ``country`` code or ``ordinal``; unmatched rows get nulls."""
    box_columns = [name for name in boxes.columns if name != on]
    return df.join(broadcast_if_small(boxes), on, "left").select(
        *df.columns, *box_columns
    )


def upsert_boxes(boxes: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``boxes`` by ``ordinal``, replacing existing boxes and inserting new ones."""
    return boxes.join(updates, "ordinal", "left_anti").unionByName(updates)
