"""Compare each named query with its reference SQL statement, where one exists, on the sample tables."""

import pytest

from cohortflow.plans import sql
from cohortflow.plans.catalog import named_queries
from tests.support import assert_same_rows, collect_rows, get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if sql.has_statement(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, duck, sample_dir, name):
    result_df = QUERIES_WITH_SQL[name](spark, sample_dir)
    expected = duck.sql(sql.load_statement(name))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_rows(result_df), expected.fetchall())

    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())
