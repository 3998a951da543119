"""Check that queries match their reference SQL, if any, and that all handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.crosscheck import get_query_sql
from meterlake.queries import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
CASES = [
    *(("sample_dir", name) for name in QUERIES_WITH_SQL),
    *(("awkward_dir", name) for name in QUERIES_WITH_SQL),
    *(("empty_dir", name) for name in QUERIES),
]
EMPTY_TABLE_RESULTS = {"approx_distinct_routes": [("all", 0, 0, 0)]}


def check(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, data_dir, get_query_sql(QUERIES[name]))
    else:
        assert result_df.collect() == EMPTY_TABLE_RESULTS.get(name, [])


@pytest.fixture(scope="module")
def checks(spark, request):
    """Futures for the selected cases, run concurrently as queries on tiny tables mostly wait."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (folder, name): pool.submit(check, spark, request.getfixturevalue(folder), name)
        for folder, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, name", CASES)
def test_query_returns_expected_rows(checks, folder, name):
    checks[folder, name].result()
