"""Tests that compare each query with its SQL definition on dirty, sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.queries.listing import discover_queries, get_sql_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield result futures for the selected test cases, keyed by (name, market).

    On small tables, single-threaded query planning dominates the runtime, so queries run concurrently.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = [(params["name"], params["market"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, market): pool.submit(run_query, name, request.getfixturevalue(market))
        for name, market in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["odd_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_sql_definition(query)]
)
def test_query_matches_sql_definition(request, results, name, market):
    expected = run_sql(
        get_sql_definition(QUERIES[name]), request.getfixturevalue(market)
    )
    assert_same_rows(results[name, market].result(), expected)


@pytest.mark.parametrize("market", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_sql_definition(query)]
)
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    results, name, market
):
    assert len(results[name, market].result()) == 0
