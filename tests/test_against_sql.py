"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib

import pytest

from tests.compare import assert_tables_equal, run_sql

_QUERY_CATEGORIES = (
    "records",
    "batching",
    "scoring",
    "updates",
    "snapshots",
    "matrices",
    "graphs",
    "streams",
)


def _collect_sql_cases() -> list:
    cases = []
    for category in _QUERY_CATEGORIES:
        query_module, sql_module = (
            importlib.import_module(f"gradloom.queries.{name}")
            for name in (category, f"{category}_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                cases.append(
                    pytest.param(query, getattr(sql_module, name.upper()), id=name)
                )
    return cases


@pytest.mark.parametrize(("query", "statement"), _collect_sql_cases())
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_tables_equal(query(spark, data_dir).toArrow(), run_sql(statement, data_dir))


@pytest.mark.parametrize(("query", "statement"), _collect_sql_cases())
def test_query_matches_reference_sql_under_cluster_plans(
    spark, awkward_dir, cluster_plans, query, statement
):
    assert_tables_equal(
        query(spark, awkward_dir).toArrow(), run_sql(statement, awkward_dir)
    )
