import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from kibblefit.domain import ALL_FEATURES, NUMERIC_COLUMNS, NUTRITION_FEATURES
from kibblefit.models import tuning
from kibblefit.models.moments import compute_moments
from kibblefit.plans.cereals import linear_models, model_selection
from kibblefit.plans.cereals.inputs import read_training_rows
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables


def reference_rmse(train, test, features, reg_param=0.0):
    x, y = brute.xy(test, features)
    return brute.rmse(
        brute.predict(brute.least_squares(*brute.xy(train, features), reg_param), x), y
    )


def test_cross_validation_returns_out_of_fold_predictions(spark, tables, caplog):
    rows = brute.training(tables, NUTRITION_FEATURES)
    with caplog.at_level("INFO", "kibblefit"):
        results = {
            row.cereal_id: row
            for row in model_selection.cross_validated_predictions(
                spark, tables
            ).collect()
        }
    assert len(results) == len(rows) and "Folds:" in caplog.text
    ratings, folds, predicted = np.array(
        [results[row["cereal_id"]][1:] for row in rows]
    ).T
    x, y = brute.xy(rows, NUTRITION_FEATURES)
    assert np.array_equal(ratings, y) and set(folds) == {1, 2, 3, 4, 5}
    for fold, size in Counter(folds).items():
        in_fold = folds == fold
        assert abs(size - len(y) / 5) <= 2 * math.sqrt(len(y))
        assert predicted[in_fold] == approx(
            brute.predict(brute.least_squares(x[~in_fold], y[~in_fold]), x[in_fold])
        )


def test_ablation(spark, tables):
    train = brute.training(tables, ALL_FEATURES)
    holdout = brute.holdout(tables, ALL_FEATURES)
    expected = []
    for dropped in ("none", *ALL_FEATURES):
        features = [name for name in ALL_FEATURES if name != dropped]
        expected.append(
            (
                dropped,
                reference_rmse(train, train, features),
                reference_rmse(train, holdout, features),
            )
        )
    assert_same_rows(
        model_selection.feature_ablation(spark, tables).collect(), expected
    )


def test_missing_marker_effect(spark, tables):
    def drop_missing(rows):
        return [
            row for row in rows if all(row[name] != -1 for name in NUTRITION_FEATURES)
        ]

    all_train = brute.training(tables, NUTRITION_FEATURES)
    holdout = drop_missing(brute.holdout(tables, NUTRITION_FEATURES))
    expected = []
    for treatment, train in (
        ("as_number", all_train),
        ("as_missing", drop_missing(all_train)),
    ):
        coefficients, intercept = brute.least_squares(
            *brute.xy(train, NUTRITION_FEATURES)
        )
        rmse = reference_rmse(train, holdout, NUTRITION_FEATURES)
        expected.append((treatment, len(train), intercept, list(coefficients), rmse))
    assert_same_rows(
        model_selection.missing_marker_effect(spark, tables).collect(), expected
    )


def test_best_penalty_per_maker(spark, tables):
    all_train = brute.training(tables, ALL_FEATURES)
    all_holdout = brute.holdout(tables, ALL_FEATURES)
    expected = []
    for maker in {row["mfr"] for row in all_holdout} - {None}:
        train, holdout = (
            [row for row in rows if row["mfr"] == maker]
            for rows in (all_train, all_holdout)
        )
        if len(train) >= 30:
            x, y = brute.xy(train, ALL_FEATURES)
            x_nonconstant = (x - x.mean(axis=0))[:, np.ptp(x, axis=0) > 0]
            has_unique_fit = (
                np.ptp(y) == 0
                or np.linalg.matrix_rank(x_nonconstant) == x_nonconstant.shape[1]
            )
            rmse, reg_param = min(
                (reference_rmse(train, holdout, ALL_FEATURES, p), p)
                for p in (0.0, 0.5, 1.0)
                if p or has_unique_fit
            )
            expected.append((maker, len(train), len(holdout), reg_param, rmse))
    assert_same_rows(
        model_selection.best_penalty_per_maker(spark, tables).collect(), expected
    )


def test_penalty_search(spark, tables):
    splits = [
        brute.xy(read(tables, ALL_FEATURES), ALL_FEATURES)
        for read in (brute.training, brute.holdout)
    ]
    l1_fits = {
        f[:2]: (f.coefficients, f.intercept)
        for f in linear_models.elastic_net_fits(spark, tables).collect()
    }
    results = model_selection.penalty_search_resumable(spark, tables).collect()
    assert [row[:3] for row in results] == [
        (3 * i + j + 1, i / 2, j / 2) for i in range(3) for j in range(3)
    ]
    for row in results:
        fit = l1_fits.get(row[1:3]) or brute.least_squares(*splits[0], row.reg_param)
        assert [row.train_rmse, row.holdout_rmse] == approx(
            [brute.rmse(brute.predict(fit, x), y) for x, y in splits]
        )
    assert [row for row in results if row.is_best] == [
        min(results, key=lambda row: row.holdout_rmse)
    ]


def test_resumed_search_skips_completed_trials(
    spark, small_tables, tmp_path, monkeypatch
):
    uninterrupted = model_selection.penalty_search_resumable(
        spark, small_tables
    ).collect()
    original_fit, fit_calls, max_fits = tuning.fit_linear, [], 4

    def fit_with_limit(moments, *penalty):
        if len(fit_calls) == max_fits:
            raise InterruptedError
        fit_calls.append(penalty)
        return original_fit(moments, *penalty)

    monkeypatch.setattr(tuning, "fit_linear", fit_with_limit)
    with pytest.raises(InterruptedError):
        model_selection.penalty_search_resumable(spark, small_tables, str(tmp_path))
    assert len(list(tmp_path.glob("results/*.json"))) == 4

    max_fits = 9
    resumed = model_selection.penalty_search_resumable(
        spark, "no tables are needed now", str(tmp_path)
    ).collect()
    assert resumed == uninterrupted
    assert len(set(fit_calls)) == len(list(tmp_path.glob("results/*.json"))) == 9


def test_failed_trial_does_not_affect_other_trials(spark, small_tables):
    train_df = read_training_rows(spark, small_tables, ALL_FEATURES)
    moments = compute_moments(train_df, NUMERIC_COLUMNS)
    grid = tuning.build_param_grid([5], ["squaredError", "hinge"], [-1.0, 1.0], [0.5])
    trials = tuning.run_trials(grid, train_df, moments)
    assert [trial.failure is None for trial in trials] == [False, True, False, False]
    assert (
        tuning.argmin_with_tolerance(
            [trial.model.quality(moments).rmse for trial in trials]
        )
        == 1
    )


def test_argmin_returns_first_index_on_ties():
    assert tuning.argmin_with_tolerance([None, 2.0, 1.0, 1.0]) == 2
    assert tuning.argmin_with_tolerance([1.0000005, 1.0], tolerance=1e-6) == 0
    assert tuning.argmin_with_tolerance([None]) is None


def test_best_regressor_is_no_worse_than_ols(spark, awkward_tables, caplog):
    with caplog.at_level("INFO", "kibblefit"):
        results = {
            row[0]: row
            for row in model_selection.best_regressor_predictions(
                spark, awkward_tables
            ).collect()
        }
    recipes = read_rows(awkward_tables, "cereal_submissions")
    assert set(results) == {
        row["submission_id"] for row in recipes if brute.is_finite(row, ALL_FEATURES)
    }
    assert all(name in caplog.text for name in model_selection.REGRESSORS)

    # The ratings are linear in the features. The GLM ties with linear regression and is listed first.
    assert {row.regressor for row in results.values()} == {"gaussian_glm"}
    train = brute.training(awkward_tables, ALL_FEATURES)
    holdout = brute.holdout(awkward_tables, ALL_FEATURES)
    actual_rmse = brute.rmse(
        [results[row["submission_id"]].prediction for row in holdout],
        brute.xy(holdout, [])[1],
    )
    assert actual_rmse == approx(reference_rmse(train, holdout, ALL_FEATURES))


def make_step_function_cereals(id_column, n_rows):
    """Build synthetic cereals whose rating is a non-monotonic step function of sugars, which only trees can fit."""
    rows = [
        {**dict.fromkeys(ALL_FEATURES, 1), id_column: i, "sugars": i % 3}
        for i in range(n_rows)
    ]
    return [{**row, "rating": 90.0 if row["sugars"] == 1 else 20.0} for row in rows]


def test_selects_decision_tree_for_step_function_ratings(spark, tmp_path):
    recipes = make_step_function_cereals("submission_id", 9)
    tables = write_tables(
        tmp_path,
        cereals=make_step_function_cereals("cereal_id", 90),
        cereal_submissions=recipes,
    )
    expected = [
        (recipe["submission_id"], "decision_tree", recipe["rating"])
        for recipe in recipes
    ]
    assert_same_rows(
        model_selection.best_regressor_predictions(spark, tables).collect(), expected
    )


def test_selects_no_regressor_without_rated_recipes(spark, tmp_path):
    unrated = [
        {**recipe, "rating": None}
        for recipe in make_step_function_cereals("submission_id", 9)
    ]
    tables = write_tables(
        tmp_path,
        cereals=make_step_function_cereals("cereal_id", 90),
        cereal_submissions=unrated,
    )
    assert model_selection.best_regressor_predictions(spark, tables).collect() == []
