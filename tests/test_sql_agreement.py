"""Check that each query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerflow.catalog import PACKAGES, discover_queries
from tests.support import as_dicts, assert_same_rows, get_physical_plan, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): statement
    for package in PACKAGES
    if find_spec(f"{package}.sql")
    for name, statement in vars(import_module(f"{package}.sql")).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Return a (plan, rows) future per selected query and folder. Planning dominates, so they run concurrently."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return get_physical_plan(result_df), as_dicts(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, outcomes, name, folder):
    expected = run_sql(request.getfixturevalue(folder), STATEMENTS[name])
    assert expected, "the data must give the query something to find"
    plan, rows = outcomes[name, folder].result()
    assert_same_rows(rows, expected)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_runs_on_empty_tables(empty_dir, outcomes, name, folder):
    _, rows = outcomes[name, folder].result()
    assert_same_rows(
        rows, run_sql(empty_dir, STATEMENTS[name]) if name in STATEMENTS else []
    )
