"""Run every built-in query on sample, edge-case and empty tables, against any reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from serieslake.queries.index import all_queries
from tests.comparison import assert_same_tables, run_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. These small jobs mostly wait, so they run concurrently."""
    items = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, results, data_dir, empty_dir):
    actual = results[name].result()
    assert actual.num_rows > 0 or data_dir == empty_dir
    if sql := get_reference_sql(name):
        assert_same_tables(actual, run_sql(sql, data_dir))
