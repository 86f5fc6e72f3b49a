"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from tallyframe.plans import named_queries
from tests.helpers import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in named_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert_matches_sql(result_df, sql, data_dir)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
