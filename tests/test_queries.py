"""Tests for catalog queries against their reference SQL and on empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hitloom.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield result futures for the selected tests. Small queries leave most cores idle, so several run concurrently."""

    def run_query(name, input_dir):
        return QUERIES[name](spark.newSession(), input_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, data):
    assert_matches_sql(
        results[name, data].result(),
        get_reference_sql(QUERIES[name]),
        request.getfixturevalue(data),
    )


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, data
):
    assert results[name, data].result().num_rows == 0
