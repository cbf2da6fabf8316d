"""Planar geometry expressions, in degrees.

A point is a row's ``longitude`` and ``latitude``. A bounding box is passed as the name of a struct column
with the box table's schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    when,
)


def is_valid_point() -> Column:
    """Check that the coordinates are in range. Never true for null, NaN or infinite values."""
    return expr(
        "longitude >= -180 AND longitude <= 180 AND latitude >= -90 AND latitude <= 90"
    )


def grid_cell_columns(cells_per_degree: int = 1) -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` columns that locate a valid point on a square grid."""
    return {
        "cell_x": floor(col("longitude") * cells_per_degree).cast("int"),
        "cell_y": floor(col("latitude") * cells_per_degree).cast("int"),
    }


def contains_point(box: str) -> Column:
    """Check whether the box contains the point, bounds inclusive. An inverted box contains no points."""
    return expr(
        f"{box}.min_lon <= longitude AND longitude <= {box}.max_lon"
        f" AND {box}.min_lat <= latitude AND latitude <= {box}.max_lat"
    )


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm. Avoids ``hypot``, which rounds differently and would change ties between boxes."""
    return sqrt(dy * dy + dx * dx)


def distance_to_centre(box: str) -> Column:
    """Return the distance in degrees from the point to the box's stored centre, without longitude wraparound."""
    return length(
        expr(f"{box}.centre_lon - longitude"), expr(f"{box}.centre_lat - latitude")
    )


def distance_to_box(box: str) -> Column:
    """Return the minimum distance in degrees from the point to the box, with longitude wraparound.

    This function treats a box with ``min_lon > max_lon`` as crossing the antimeridian.
    """
    longitude = col("longitude")
    latitude = col("latitude")
    west = col(f"{box}.min_lon")
    east = col(f"{box}.max_lon")
    within_west = longitude >= west
    within_east = longitude <= east
    in_lon_range = when(west > east, within_west | within_east).otherwise(
        within_west & within_east
    )
    edge_distance = least(
        _longitude_distance(longitude, west), _longitude_distance(longitude, east)
    )
    dx = when(in_lon_range, 0.0).otherwise(edge_distance)
    dy = greatest(
        lit(0.0), col(f"{box}.min_lat") - latitude, latitude - col(f"{box}.max_lat")
    )
    return length(dx, dy)


def _longitude_distance(longitude: Column, other: Column) -> Column:
    difference = longitude - other
    return F.abs(difference - 360.0 * rint(difference / 360.0))
