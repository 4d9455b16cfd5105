"""Compare each built-in query with its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import eventstate.queries
from tests.comparing import assert_matches_sql


def queries_with_sql() -> dict[str, tuple]:
    queries = {}
    for module_info in pkgutil.iter_modules(
        eventstate.queries.__path__, "eventstate.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                queries[name] = (query, sql)
    return queries


QUERIES = queries_with_sql()


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def results(request, spark, scaled_spark, data_folders):
    """Yield a data folder and futures for the selected queries, run concurrently to save time.

    The edge-case ("odd") tables use large-scale query plans.
    """
    session = scaled_spark if request.param == "odd" else spark
    folder = data_folders[request.param]

    def run_query(name: str):
        return QUERIES[name][0](session, folder).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    query_names = [case["name"] for case in cases if case["results"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield folder, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    folder, futures = results
    assert_matches_sql(futures[name].result(), QUERIES[name][1], folder)
