"""Tests that the number of rows per task stays bounded when aggregating map tiles."""

import re

from tagatlas.plans.geography.maps import build_tiles
from tagatlas.session import session_settings


def test_tile_aggregation_partitions_scale_with_row_count(spark):
    photos = spark.range(300).selectExpr(
        "string(id) AS user_nsid",
        "string(id) AS user_tags",
        "id / 64 AS longitude",
        "0d AS latitude",
    )
    with session_settings(spark, {"spark.tagatlas.taskRows": "50"}):
        tiles = build_tiles(photos)
    assert sum(row.records for row in tiles.collect()) == 7 * 300
    plan = tiles._jdf.queryExecution().executedPlan().toString()
    assert (
        min(
            map(int, re.findall(r"hashpartitioning\(square#\w+, [\w#]+, (\d+)\)", plan))
        )
        >= 7 * 300 / 50
    )
