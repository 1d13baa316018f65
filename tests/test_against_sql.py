"""Check each query that can be expressed in SQL against its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_equals_sql, run_sql

QUERY_MODULES = [
    "exports.queries",
    "pulls.queries",
    "deletes.queries",
    "audits.queries",
    "reports.queries",
    "lineage.queries",
    "maintenance.queries",
    "steps.stock",
    "steps.pulls",
    "steps.deletes",
    "steps.outputs",
]


def find_queries_with_sql():
    """Pair public queries with the matching upper-case constant in their package's ``sql`` module."""
    for module_name in QUERY_MODULES:
        module = import_module(f"specimenflow.{module_name}")
        sql_module = import_module(f"{module.__package__}.sql")
        for query_name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = (
                function.__module__ == module.__name__
                and not query_name.startswith("_")
            )
            if is_public and hasattr(sql_module, query_name.upper()):
                yield query_name, (function, getattr(sql_module, query_name.upper()))


QUERIES_WITH_SQL = dict(find_queries_with_sql())


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_folder):
    """Run the selected comparisons concurrently, as each leaves most cores idle on small data."""

    def compare(query, sql):
        assert run_sql(messy_folder, sql).num_rows > 0
        assert_equals_sql(query(spark, messy_folder), messy_folder, sql)

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(compare, *QUERIES_WITH_SQL[name]) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_inventory(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["export_projection", "pull_list_report", "cohort_pull", "cascade_delete"]
)
def test_query_matches_sql_on_sample_inventory(
    spark, many_partitions, sample_folder, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_equals_sql(query(spark, sample_folder), sample_folder, sql)


@pytest.mark.parametrize(
    "name",
    [
        "export_by_study",
        "pull_list_report",
        "request_tolerance_sweep",
        "delete_audit",
        "reference_integrity_audit",
        "stock_rollup",
        "lineage_descendant_totals",
    ],
)
def test_query_matches_sql_on_empty_inventory(spark, empty_folder, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_equals_sql(query(spark, empty_folder), empty_folder, sql)
