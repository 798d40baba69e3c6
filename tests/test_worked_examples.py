"""Tests on small inputs with hand-calculated expected results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from kibblefit.functions import scores
from kibblefit.functions.breeds import (
    BREED_COLUMNS,
    pure_breed,
    purebred_counts,
    purebred_percentages,
)
from kibblefit.models.isotonic import fit_isotonic
from kibblefit.operators.summary import compare_distributions, summarize_columns
from kibblefit.session import BROADCAST_BYTES, SORT_RANGE_ROWS
from tests.support.sessions import settings


def test_purebred_requires_single_breed_without_mixed_breed_marker(spark):
    expected = {
        ("Pug", None, None, None): "Pug",
        (None, None, "Pug", None): "Pug",
        ("Pug", None, None, "Mischling"): "Pug",
        ("Pug ", None, None, None): "Pug ",
        ("Pug", "Mischling", None, None): None,
        (None, None, "Pug", ""): None,
        ("Pug", None, "Pug", None): None,
        (None, None, None, None): None,
    }
    dogs_df = spark.createDataFrame(
        list(expected), ", ".join(f"{name} string" for name in BREED_COLUMNS)
    )
    assert {
        tuple(row[:4]): row[4] for row in dogs_df.select("*", pure_breed()).collect()
    } == expected
    breeds = {"pug": "Pug"}
    assert tuple(
        dogs_df.agg(*purebred_counts(breeds))
        .select(*purebred_percentages(F.lit(8), breeds))
        .first()
    ) == (3, 37.5)


@pytest.mark.parametrize(
    "logits, probabilities, place, loss_of_first",
    [
        ([0.0, math.log(3)], [0.25, 0.75], 1, math.log(4)),
        ([5.0, 5.0], [0.5, 0.5], 0, math.log(2)),
        ([-900.0, 900.0], [0.0, 1.0], 1, 1800.0),
        ([7.0], [1.0], 0, 0.0),
    ],
)
def test_softmax_argmax_and_cross_entropy(
    spark, logits, probabilities, place, loss_of_first
):
    logits_col = F.lit(logits)
    columns = (
        scores.softmax(logits_col),
        scores.argmax(logits_col),
        scores.cross_entropy(logits_col, F.lit(0)),
        scores.top_probability(logits_col),
    )
    actual = spark.range(1).select(*columns).first()
    assert actual[0] == approx(probabilities) and actual[1:] == approx(
        (place, loss_of_first, max(probabilities))
    )


def test_score_array_is_valid_only_when_non_empty_and_finite(spark):
    df = spark.createDataFrame(
        zip([[1.0], [], None, [None], [math.nan], [-math.inf]]), "s array<double>"
    )
    assert [
        row[0] for row in df.select(scores.is_valid_score_array(df.s)).collect()
    ] == [True] + [False] * 5


def test_isotonic_pools_adjacent_violators_weighted_by_row_count(spark):
    train_df = spark.createDataFrame(
        [(1, 1.0), (2, 7.0), (3, 2.0), (3, 3.0), (5, 8.0), (6, None)], "x int, y double"
    )
    test_df = spark.createDataFrame(
        [(0.0,), (1.5,), (2.0,), (3.0,), (4.0,), (9.0,), (None,)], "x double"
    )
    predictions = fit_isotonic(train_df, "x", "y").predict(test_df).collect()
    assert [row.prediction for row in predictions] == [
        1.0,
        2.5,
        4.0,
        4.0,
        6.0,
        8.0,
        None,
    ]


def test_isotonic_pools_high_cardinality_input_by_range_partition_first(spark):
    df = spark.range(3000).selectExpr(
        "id / 7 AS x", "id / 3000 + pmod(hash(id), 100) / 10 AS y", "id"
    )
    baseline_model = fit_isotonic(df, "x", "y")
    with settings(spark, {BROADCAST_BYTES: "8k", SORT_RANGE_ROWS: "500"}):
        partitioned_model = fit_isotonic(df, "x", "y")
        with pytest.raises(ValueError, match="round x first"):
            fit_isotonic(df, "x", "id")
    assert np.array(partitioned_model.predict(df).collect()) == approx(
        np.array(baseline_model.predict(df).collect())
    )


def test_summary_quartiles_are_not_interpolated(spark):
    values = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0, math.nan]
    df = spark.createDataFrame([(value, None) for value in values], "x double, y int")
    x_stats, y_stats = sorted(summarize_columns(df, ["x", "y"]).collect())
    assert x_stats[1:] == approx((8, 5.0, math.sqrt(32 / 7), 2.0, 4.0, 4.0, 5.0, 9.0))
    assert y_stats[1:] == (0, *[None] * 7)


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    schema = "same int, shifted int, apart int"
    baseline_df = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 2), (2, 3, 3), (2, 4, 4)], schema
    )
    current_df = spark.createDataFrame([(1, 3, 8), (2, 9, 9)], schema)
    actual = {
        row.column_name: row[1:]
        for row in compare_distributions(
            baseline_df, current_df, baseline_df.columns
        ).collect()
    }
    assert actual == {
        "same": (4, 2, 1.5, 1.5, 0),
        "shifted": (4, 2, 2.5, 6, 0.5),
        "apart": (4, 2, 2.5, 8.5, 1),
    }
