"""Compare each exact query with its DuckDB reference SQL on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql, get_executed_plan

SQL = dict(EXACT_QUERIES)
FOLDERS = ("small_folder", "awkward_folder", "empty_folder")
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def checks(spark, request):
    """Submit the selected checks up front to run concurrently, since stage latency dominates on small tables."""

    def check_query(query, folder: str) -> None:
        result_df = query(spark, folder)
        assert_matches_sql(result_df, SQL[query], folder)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_executed_plan(result_df)
        ]

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["folder"]): pool.submit(
            check_query, case["query"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(checks, query, folder):
    checks[query, folder].result()
