"""Test that queries without an SQL equivalent return well-defined results instead of failing on empty training data."""

import pytest

from kibblefit.plans import equivalent_sql, named_queries
from tests.support.tables import edge_case_rows, write_tables

QUERIES_WITHOUT_SQL = {
    name: query for name, query in named_queries().items() if not equivalent_sql(query)
}

EMPTY_INPUT_ROW_COUNTS = {
    "feature_ablation": 13,
    "linear_holdout_metrics": 2,
    "missing_marker_effect": 2,
    "penalty_search_resumable": 9,
    "rating_regression_report": 1,
    "regression_tuning_job": 90,
    "regressor_comparison_job": 6,
    "validated_tuning_job": 90,
}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_empty_tables(spark, empty_tables, name):
    rows = QUERIES_WITHOUT_SQL[name](spark, empty_tables).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        value is None
        for row in rows
        for column, value in row.asDict().items()
        if column.endswith("rmse")
    )


@pytest.mark.parametrize(
    "name, column",
    [
        ("score_what_if_recipes", "prediction"),
        ("isotonic_predictions", "prediction"),
        ("random_forest_predictions", "prediction"),
        ("age_network_one_hot", "predicted_class"),
        ("stream_age_predictions", "predicted_class"),
    ],
)
def test_untrained_model_predicts_null_for_every_message(spark, tmp_path, name, column):
    rows = edge_case_rows()
    tables = write_tables(
        tmp_path,
        dog_arrivals=rows["dog_arrivals"],
        cereal_submissions=rows["cereal_submissions"],
    )
    assert [row[column] for row in named_queries()[name](spark, tables).collect()] == [
        None
    ] * 300
