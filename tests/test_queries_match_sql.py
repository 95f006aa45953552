"""Tests that every query with reference SQL matches DuckDB on edge-case data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from millwright.plans.catalog import discover_queries
from tests.support import assert_same_rows, run_sql

# The density is a binned approximation; all other results are exact.
TOLERANCES = {"anomaly_score_density": 0.005}


def get_reference_sql(query) -> str | None:
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Run the selected queries concurrently with auto-broadcast disabled and yield their futures by name."""

    def run_query(name):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = QUERIES[name](session, odd_dir)
        return (
            result_df.columns,
            result_df.collect(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_names = [
        item.callspec.id
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(results, odd_dir, name):
    columns, rows, plan = results[name].result()
    expected_columns, expected_rows = run_sql(get_reference_sql(QUERIES[name]), odd_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows, TOLERANCES.get(name, 1e-9))
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "EvalPython" not in plan
    )
