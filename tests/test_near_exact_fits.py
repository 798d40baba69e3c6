"""Test that errors reported for near-exact fits reflect the actual residuals rather than floating-point noise."""

import numpy as np
import pytest
from pytest import approx

from kibblefit.domain import ALL_FEATURES, NUTRITION_FEATURES
from kibblefit.plans.cereals import linear_models, model_selection
from tests.support import brute_force as brute
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def formula_tables(medium_tables, tmp_path_factory):
    """Write the sample cereals with synthetic ratings, linear in the nutrition features and rounded to six decimals."""
    weights = np.random.default_rng(0).normal(size=len(NUTRITION_FEATURES))

    def make_rows(table):
        rows = [
            row
            for row in read_rows(medium_tables, table)
            if brute.is_finite(row, [*ALL_FEATURES, "rating"])
        ]
        ratings = brute.xy(rows, NUTRITION_FEATURES)[0] @ weights + 50
        return [
            {**row, "rating": round(rating, 6)} for row, rating in zip(rows, ratings)
        ]

    tables_dir = tmp_path_factory.mktemp("formula")
    return write_tables(
        tables_dir,
        cereals=make_rows("cereals"),
        cereal_submissions=make_rows("cereal_submissions"),
    )


@pytest.fixture(scope="module")
def sides(formula_tables):
    return brute.training(formula_tables, ALL_FEATURES), brute.holdout(
        formula_tables, ALL_FEATURES
    )


def approx_reference_rmse(train, test, features):
    x, y = brute.xy(test, features)
    return approx(
        brute.rmse(
            brute.predict(brute.least_squares(*brute.xy(train, features)), x), y
        ),
        rel=1e-3,
        abs=0,
    )


def filter_by_maker(rows, maker):
    return [row for row in rows if row["mfr"] == maker]


def test_ablation(spark, formula_tables, sides):
    results = {
        row.left_out: row
        for row in model_selection.feature_ablation(spark, formula_tables).collect()
    }
    for dropped, row in results.items():
        features = [name for name in ALL_FEATURES if name != dropped]
        assert [row.train_rmse, row.holdout_rmse] == [
            approx_reference_rmse(sides[0], split, features) for split in sides
        ]
        assert row.train_rmse >= results["none"].train_rmse


def test_fit_per_maker(spark, formula_tables, sides):
    for fit in linear_models.linear_fit_per_maker(spark, formula_tables).collect():
        rows = filter_by_maker(sides[0], fit.mfr)
        assert fit.common_rmse == approx_reference_rmse(
            sides[0], rows, NUTRITION_FEATURES
        )
        assert len(
            rows
        ) < 30 or fit.common_rmse >= fit.own_rmse == approx_reference_rmse(
            rows, rows, NUTRITION_FEATURES
        )


def test_best_penalty_per_maker(spark, formula_tables, sides):
    best_fits = model_selection.best_penalty_per_maker(spark, formula_tables).collect()
    assert {fit.reg_param for fit in best_fits} == {0}
    for fit in best_fits:
        assert fit.holdout_rmse == approx_reference_rmse(
            *(filter_by_maker(split, fit.mfr) for split in sides), ALL_FEATURES
        )


def test_penalty_search(spark, formula_tables, sides):
    ols = model_selection.penalty_search_resumable(spark, formula_tables).first()
    assert [ols.train_rmse, ols.holdout_rmse] == [
        approx_reference_rmse(sides[0], split, ALL_FEATURES) for split in sides
    ]


def test_missing_marker_effect(spark, formula_tables, sides):
    train, holdout = (
        [row for row in split if all(row[name] != -1 for name in NUTRITION_FEATURES)]
        for split in sides
    )
    actual = [
        row.holdout_rmse
        for row in model_selection.missing_marker_effect(
            spark, formula_tables
        ).collect()
    ]
    assert actual == [
        approx_reference_rmse(rows, holdout, NUTRITION_FEATURES)
        for rows in (sides[0], train)
    ]


def test_cross_validation_report(spark, formula_tables, sides, caplog):
    with caplog.at_level("INFO", "kibblefit"):
        predictions_df = model_selection.cross_validated_predictions(
            spark, formula_tables
        )
    fold_by_id = dict(predictions_df.select("cereal_id", "fold").collect())
    lines = [
        line.split() for line in caplog.text.split("Folds:\n")[1].splitlines()[1:6]
    ]
    assert [int(line[0]) for line in lines] == [1, 2, 3, 4, 5]
    for fold, _, rmse, _ in lines:
        splits = (
            [
                row
                for row in sides[0]
                if (fold_by_id[row["cereal_id"]] == int(fold)) == t
            ]
            for t in (False, True)
        )
        assert float(rmse) == approx_reference_rmse(*splits, NUTRITION_FEATURES)
