"""Check each built-in query's physical plan and compare its result with its reference SQL, if any."""

from importlib import resources

import pytest

from tests.comparison import assert_matches_sql
from tillroll.queries import expected_sql
from tillroll.queries.catalog import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("tillroll.queries") / "sql" / f"{name}.sql").is_file()
]

# Physical operators that compare every pair of rows or serialize rows to Python workers.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def find_forbidden_operators(dfs, capsys) -> list[str]:
    for df in dfs:
        df.explain()
    plans = capsys.readouterr().out
    return [operator for operator in FORBIDDEN_OPERATORS if operator in plans]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_with_scalable_plan(
    spark, request, stored_steps, capsys, name, tables
):
    tables_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, tables_dir)
    assert find_forbidden_operators([*stored_steps, result_df], capsys) == []
    assert_matches_sql(result_df, expected_sql(name), tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables_with_scalable_plan(
    spark, empty_tables, stored_steps, capsys, name
):
    result_df = QUERIES[name](spark, empty_tables)
    assert find_forbidden_operators([*stored_steps, result_df], capsys) == []
    # Only a global aggregate can return a row for empty input.
    assert len(result_df.collect()) <= 1
