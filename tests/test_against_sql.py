"""Check that every query expressible in SQL matches DuckDB's result for its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from outreach.queries.catalog import all_queries
from tests.support.compare import assert_same_table, get_expected_sql, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]
EXPECTED_ROW_COUNTS = {"send_volume_forecast": 12, "campaign_run_ledger": 40}


@pytest.fixture(scope="module")
def started(request, spark):
    """Yield futures for the selected tests' queries, run concurrently as planning time dominates."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module:
            name, tables = test.callspec.params["name"], test.callspec.params["tables"]
            futures[name, tables] = pool.submit(
                run_query, name, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(started, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_expected_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_table(started[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(started, empty_dir, name, tables):
    result = started[name, tables].result()
    if name in QUERIES_WITH_SQL:
        assert_same_table(result, run_sql(empty_dir, get_expected_sql(QUERIES[name])))
    else:
        assert result.num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
