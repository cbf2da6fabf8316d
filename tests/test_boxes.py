"""Test spatial joins against a brute-force scan of all boxes for every point."""

import math
import random

import pytest

from tagatlas.operators.boxes import (
    assign_country,
    box_join,
    count_overlaps,
    country_ids,
    with_nearest_box,
)
from tagatlas.operators.joins import BROADCAST_ROWS_CONFIG_KEY
from tagatlas.session import session_settings
from tagatlas.sources.tables import BOX_SCHEMA
from tests.frames import make_df, rows

POINT_SCHEMA = "n int, longitude double, latitude double"


@pytest.fixture(params=["500000", "0"], ids=["broadcast", "shuffled"])
def world(spark, request):
    """Yield random points and boxes under both join strategies, using whole degrees to hit boundaries and ties."""
    rng = random.Random(3)
    boxes = []
    for ordinal in range(60):
        west = rng.randrange(-180, 180)
        south = rng.randrange(-100, 80)
        east = (west + rng.randrange(70) + 180) % 360 - 180
        north = south + rng.randrange(40)
        boxes.append(
            (
                ordinal,
                f"C{ordinal}",
                west,
                south,
                east,
                north,
                west // 40 * 40,
                south // 40 * 40,
            )
        )
    points = [(n, rng.randint(-180, 180), rng.randint(-90, 90)) for n in range(1500)]
    points += [(-1, 180, 90), (-2, -180, -90), *points[:20]]
    with session_settings(spark, {BROADCAST_ROWS_CONFIG_KEY: request.param}):
        yield points, boxes


def find_containing_boxes(point, boxes):
    _, x, y = point
    return [
        (math.sqrt((centre_y - y) ** 2 + (centre_x - x) ** 2), ordinal, country)
        for ordinal, country, west, south, east, north, centre_x, centre_y in boxes
        if west <= x <= east and south <= y <= north
    ]


def distance_to_box(point, box):
    (_, x, y), (west, south, east, north) = point, box[2:6]
    in_lon_range = (x >= west or x <= east) if west > east else west <= x <= east
    dx = (
        0
        if in_lon_range
        else min(min(abs(x - edge), 360 - abs(x - edge)) for edge in (west, east))
    )
    return math.sqrt(dx**2 + max(0, south - y, y - north) ** 2)


def test_box_join_and_assign_country_match_brute_force(spark, world):
    points, boxes = world
    input_dfs = make_df(spark, POINT_SCHEMA, points), make_df(spark, BOX_SCHEMA, boxes)
    assert rows(
        box_join(*input_dfs).select("n", "distance", "ordinal", "country")
    ) == sorted(
        (point[0], *match)
        for point in points
        for match in find_containing_boxes(point, boxes)
    )
    assert rows(
        assign_country(*input_dfs, "left").select("n", "ordinal", "country")
    ) == sorted(
        (point[0], *min(find_containing_boxes(point, boxes), default=(None,) * 3)[1:])
        for point in points
    )


def test_nearest_box_matches_brute_force(spark, world):
    points, boxes = world
    nearest_df = with_nearest_box(
        make_df(spark, POINT_SCHEMA, points), make_df(spark, BOX_SCHEMA, boxes)
    )
    assert rows(nearest_df.select("n", "gap", "country")) == sorted(
        (point[0], *min((distance_to_box(point, box), *box[:2]) for box in boxes)[::2])
        for point in points
    )


def test_overlaps_spanning_multiple_cells_are_counted_once(spark, world):
    _, boxes = world

    def intersects(left, right):
        return all(
            max(left[i], right[i]) <= min(left[i + 2], right[i + 2]) for i in (2, 3)
        )

    counts = [
        (box[0], sum(intersects(box, other) for other in boxes if other is not box))
        for box in boxes
    ]
    assert rows(count_overlaps(make_df(spark, BOX_SCHEMA, boxes))) == [
        count for count in counts if count[1]
    ]


def test_assign_country_handles_boundaries_ties_and_invalid_points(spark, boxes):
    cases = [
        (0.0, 0.0, "ZZ"),
        (9.0, 5.0, "BB"),
        (8.0, 5.0, "ZZ"),
        (16.0, 5.0, "BB"),
        (17.0, 5.0, "PP"),
        (-400.0, -92.0, "01"),
        (175.0, 0.0, None),
        (5.0, 16.0, None),
        (math.nan, 5.0, None),
        (-math.inf, -70.0, None),
        (None, -70.0, None),
    ]
    located_df = assign_country(
        make_df(spark, "longitude double, latitude double, wanted string", cases),
        boxes,
        "left",
    )
    results = located_df.select("country", "wanted").collect()
    assert len(results) == len(cases)
    assert all(country == expected for country, expected in results)


def test_country_ids_maps_between_codes_and_ordinals(spark, boxes):
    by_code_df = country_ids(
        make_df(spark, "country string", [("WW",), ("ww",)]), boxes
    )
    assert rows(by_code_df.select("country", "ordinal")) == [("WW", 3), ("ww", None)]
    by_ordinal_df = country_ids(
        make_df(spark, "ordinal bigint", [(3,), (99,)]), boxes, on="ordinal"
    )
    assert rows(by_ordinal_df.select("ordinal", "country")) == [(3, "WW"), (99, None)]
