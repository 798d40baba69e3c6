"""Every query with an equivalent SQL statement returns the same result as that statement."""

import pytest

from kibblefit.plans import equivalent_sql, named_queries
from tests.support.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if equivalent_sql(query)
}


def assert_matches_sql(spark, name, tables):
    columns, expected = run_sql(equivalent_sql(QUERIES_WITH_SQL[name]), tables)
    result_df = QUERIES_WITH_SQL[name](spark, tables)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_and_edge_case_tables(spark, tables, name):
    assert_matches_sql(spark, name, tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_large_scale_plans(
    spark, awkward_tables, large_scale_plans, name
):
    assert_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(spark, name, empty_tables)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES_WITH_SQL.items()
        if "deliveries" not in query.__module__
    ],
)
def test_matches_sql_when_only_ids_are_populated(spark, blank_tables, name):
    assert_matches_sql(spark, name, blank_tables)
