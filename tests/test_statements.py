"""Tests that every query with a SQL equivalent matches its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tagatlas.catalog import QUERIES
from tagatlas.plans.sql import list_sql_queries
from tests.comparison import assert_same_table, run_reference_query


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently in separate sessions, since a single query leaves most cores idle."""

    def run_query(query, data_dir):
        return QUERIES[query](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["folder"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", list_sql_queries())
def test_query_matches_reference_sql(request, results, query, folder):
    expected = run_reference_query(query, request.getfixturevalue(folder))
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_table(results[query, folder].result(), expected)
