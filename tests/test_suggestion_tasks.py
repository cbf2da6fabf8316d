"""Tests that the number of rows per task stays bounded when pairing tags and aggregating votes."""

import re
from tagatlas.plans.models.suggestions import suggest
from tagatlas.session import session_settings
from tests.frames import make_df, rows


def test_vote_aggregation_partitions_scale_with_row_count(spark, tmp_path):
    make_df(
        spark, "tag string, id bigint", [("a", 1), ("b", 2), ("c", 3)]
    ).write.parquet(f"{tmp_path}/tags")
    make_df(
        spark, "given bigint, id bigint, confidence bigint", [(1, 3, 500)]
    ).write.parquet(f"{tmp_path}/rules")
    with session_settings(spark, {"spark.tagatlas.taskRows": "10"}):
        suggestions_df = suggest(
            spark.range(100).selectExpr("id AS photo_id", "'a' AS tag"),
            str(tmp_path),
            2,
        )
    assert rows(suggestions_df) == [
        (n, *ranked_tag) for n in range(100) for ranked_tag in [(1, "c"), (2, "b")]
    ]
    plan = suggestions_df._jdf.queryExecution().executedPlan().toString()
    assert (
        min(
            map(
                int,
                re.findall(r"hashpartitioning\(photo_id#\w+, id#\w+, (\d+)\)", plan),
            )
        )
        >= 500 / 10
    )
