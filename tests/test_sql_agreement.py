"""Check every query with a SQL equivalent against DuckDB, using default and partitioned plans."""

import pytest

from tablewright.plans import catalog
from tablewright.plans.football import sql as football_sql
from tablewright.plans.studies import sql as studies_sql
from tablewright.plans.verses import sql as verses_sql
from tests.support import assert_same_rows, data_dir, run_sql

CASES = [
    pytest.param(query, getattr(module, name.upper()), id=name)
    for name, query in catalog.discover_queries().items()
    for module in (football_sql, studies_sql, verses_sql)
    if hasattr(module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_duckdb_on_sample_data(spark, query, statement):
    input_dir = data_dir("sf0.001")
    assert_same_rows(query(spark, input_dir).toArrow(), run_sql(statement, input_dir))


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_partitioned_plan_matches_duckdb_on_dirty_data(
    spark, partitioned, odd_dir, query, statement
):
    assert_same_rows(query(spark, odd_dir).toArrow(), run_sql(statement, odd_dir))
