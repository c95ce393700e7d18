"""Compare every query expressible in SQL with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tickerloom.plans.catalog import all_queries
from tickerloom.plans.sql import has_sql_file

# These queries return one column that their reference SQL omits: a timestamp or path that varies between runs.
PARTIAL_SQL_CASES = {
    "run_report": ("watchlist_reports", ["run_timestamp"]),
    "audit_trail": ("audit_records", ["run_timestamp"]),
    "export_tables": ("exported_row_counts", ["location"]),
}
SQL_CASES = {
    name: (name, []) for name in all_queries() if has_sql_file(name)
} | PARTIAL_SQL_CASES


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because one small query leaves most cores idle."""

    def run_query(name):
        return all_queries()[name](spark, data_dir).toArrow()

    tests = (item for item in request.session.items if item.module is request.module)
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_reference_sql(name, results, data_dir):
    sql_name, excluded_columns = SQL_CASES[name]
    assert_same_rows(
        results[name].result().drop_columns(excluded_columns),
        run_sql(data_dir, sql_name),
    )
