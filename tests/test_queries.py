"""Test built-in queries against their reference SQL and on empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_check import assert_matches_sql
from viewmart.cli import get_builtin_queries

QUERIES = get_builtin_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Queries run concurrently because they mostly wait on Spark."""
    selected_items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(
            QUERIES[name], spark, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_its_sql(results, request, name, tables):
    assert_matches_sql(
        results[name, tables].result(),
        request.getfixturevalue(tables),
        SQL_STATEMENTS[name],
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    grand_totals = {
        "approx_reach_rollup": [(None, None, 0, 0)],
        "approx_watch_quantiles": [(None, 0, *[None] * 4)],
    }
    assert QUERIES[name](spark, empty_dir).collect() == grand_totals.get(name, [])
