"""Test the linear model queries against brute-force reference fits and MLlib."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pytest import approx

from kibblefit.domain import ALL_FEATURES, NUMERIC_COLUMNS, NUTRITION_FEATURES
from kibblefit.models.huber import fit_huber
from kibblefit.models.linear import fit_linear, glm_summary
from kibblefit.models.moments import Moments, compute_moments_by_part, compute_moments
from kibblefit.plans.cereals import linear_models
from kibblefit.plans.cereals.inputs import read_training_rows
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def make_training_df(spark, x, y):
    columns = [*(f"x{i}" for i in range(x.shape[1])), "y"]
    return spark.createDataFrame(np.column_stack([x, y]).tolist(), columns), columns


def reference_ols_fit(tables):
    return brute.least_squares(
        *brute.xy(brute.training(tables, NUTRITION_FEATURES), NUTRITION_FEATURES)
    )


@pytest.fixture(scope="module")
def assembled(spark, small_tables):
    train_df = read_training_rows(spark, small_tables, ALL_FEATURES)
    return VectorAssembler(
        inputCols=list(ALL_FEATURES), outputCol="features"
    ).transform(train_df)


def test_coefficients(spark, tables):
    coefficients, intercept = reference_ols_fit(tables)
    n = len(brute.training(tables, NUTRITION_FEATURES))
    expected = [
        (term, value, n)
        for term, value in zip(
            [*NUTRITION_FEATURES, "intercept"], [*coefficients, intercept]
        )
    ]
    assert_same_rows(
        linear_models.linear_coefficients(spark, tables).collect(), expected
    )


def test_holdout_metrics(spark, tables):
    expected = []
    for split, read_split in (("train", brute.training), ("holdout", brute.holdout)):
        x, y = brute.xy(read_split(tables, NUTRITION_FEATURES), NUTRITION_FEATURES)
        predicted = brute.predict(reference_ols_fit(tables), x)
        expected.append(
            (split, len(y), brute.rmse(predicted, y), brute.r2(predicted, y))
        )
    assert_same_rows(
        linear_models.linear_holdout_metrics(spark, tables).collect(), expected
    )


def test_what_if_recipes(spark, tables):
    fit, (x_train, _) = reference_ols_fit(tables), brute.xy(
        brute.training(tables, NUTRITION_FEATURES), NUTRITION_FEATURES
    )
    x_min = x_train.min(axis=0)
    x_max = x_train.max(axis=0)
    expected = []
    for recipe in brute.deduplicate(read_rows(tables, "cereal_submissions")):
        scores = (None, None)
        if brute.is_finite(recipe, NUTRITION_FEATURES):
            x = np.array([recipe[name] for name in NUTRITION_FEATURES])
            scores = (brute.predict(fit, x), int(np.sum((x < x_min) | (x > x_max))))
        expected.append((recipe["submission_id"], *scores))
    assert_same_rows(
        linear_models.score_what_if_recipes(spark, tables).collect(), expected
    )


def test_largest_residuals(spark, tables):
    rows = brute.training(tables, NUTRITION_FEATURES)
    predicted = brute.predict(
        reference_ols_fit(tables), brute.xy(rows, NUTRITION_FEATURES)[0]
    )
    residuals = [
        (r["cereal_id"], r["cereal_name"], r["rating"], p, r["rating"] - p)
        for r, p in zip(rows, predicted)
    ]
    largest = sorted(residuals, key=lambda row: (-round(abs(row[-1]), 9), row[0]))[:100]
    expected = [(rank, *row) for rank, row in enumerate(largest, start=1)]
    assert_same_rows(linear_models.largest_residuals(spark, tables).collect(), expected)


def test_ridge(spark, tables):
    x, y = brute.xy(brute.training(tables, ALL_FEATURES), ALL_FEATURES)
    expected = [
        (reg_param, term, value)
        for reg_param in (0.5, 1.0)
        for term, value in zip(
            [*ALL_FEATURES, "intercept"],
            np.append(*brute.least_squares(x, y, reg_param)),
        )
    ]
    assert_same_rows(
        linear_models.ridge_coefficients(spark, tables).collect(), expected
    )


def test_elastic_net_satisfies_kkt_conditions(spark, tables):
    x, y = brute.xy(brute.training(tables, ALL_FEATURES), ALL_FEATURES)
    fits = linear_models.elastic_net_fits(spark, tables).collect()
    assert [fit[:3] for fit in fits] == list(
        itertools.product((0.5, 1.0), (0.5, 1.0), [len(y)])
    )
    for fit in fits:
        weights = x.std(axis=0) * fit.coefficients
        residuals = y - brute.predict((fit.coefficients, fit.intercept), x)
        l1 = fit.reg_param * fit.elastic_net
        l2 = fit.reg_param * (1 - fit.elastic_net) / y.std()
        neg_gradient = residuals @ x / len(y) / x.std(axis=0) - l2 * weights
        active = weights != 0
        assert residuals.mean() == approx(0, abs=1e-9)
        assert neg_gradient[active] == approx(l1 * np.sign(weights[active])) and np.all(
            np.abs(neg_gradient[~active]) <= l1
        )
        assert fit.n_nonzero == active.sum() < len(ALL_FEATURES)
        penalty = l1 * np.abs(weights).sum() + l2 * weights @ weights / 2
        assert fit.objective == approx(np.mean(residuals**2) / 2 + penalty)


@pytest.mark.parametrize(
    "reg_param, elastic_net", [(0.0, 0.0), (1.0, 0.0), (0.5, 0.5), (1.0, 1.0)]
)
def test_regularization_matches_mllib(assembled, reg_param, elastic_net):
    params = {
        "regParam": reg_param,
        "elasticNetParam": elastic_net,
        "maxIter": 10_000,
        "tol": 1e-14,
    }
    expected = LinearRegression(labelCol="rating", **params).fit(assembled)
    actual = fit_linear(
        compute_moments(assembled, NUMERIC_COLUMNS), reg_param, elastic_net
    )
    assert [*actual.coefficients, actual.intercept] == approx(
        [*expected.coefficients, expected.intercept], abs=1e-4
    )


def test_huber_fits_minimize_objective(spark, tables):
    x, y = brute.xy(brute.training(tables, ALL_FEATURES), ALL_FEATURES)
    fits = linear_models.huber_fits(spark, tables).collect()
    assert [fit[:2] for fit in fits] == [(0.0, len(y)), (0.5, len(y)), (1.0, len(y))]
    for fit in fits:
        solution = np.array([*fit.coefficients, fit.intercept, fit.sigma])
        perturbed = solution * np.random.default_rng(0).normal(
            1, 1e-3, (100, len(solution))
        )
        objectives = [
            brute.huber_objective(x, y, fit.reg_param, p[:-2], *p[-2:])
            for p in (solution, *perturbed)
        ]
        assert fit.objective == approx(objectives[0]) and min(
            objectives
        ) >= fit.objective * (1 - 1e-8)


@pytest.mark.parametrize("reg_param", [0.0, 0.5])
def test_huber_converges_to_mllib_optimum_in_few_passes(assembled, reg_param):
    estimator = LinearRegression(
        labelCol="rating", loss="huber", regParam=reg_param, maxIter=500, tol=1e-12
    )
    expected = estimator.fit(assembled)
    history = fit_huber(
        assembled, compute_moments(assembled, NUMERIC_COLUMNS), [reg_param]
    )[reg_param]
    actual = [
        *history[-1].model.coefficients,
        history[-1].model.intercept,
        history[-1].sigma,
    ]
    assert actual == approx(
        [*expected.coefficients, expected.intercept, expected.scale], abs=0.02
    )
    assert len(history) <= 10


@pytest.mark.parametrize("n_wild", [0, 20])
def test_huber_recovers_true_coefficients_despite_label_outliers(spark, n_wild):
    x = np.random.default_rng(1).normal(size=(200, 2))
    x = np.column_stack([x, np.full(200, 0.1)])
    y = x @ [2.0, -3.0, 0.0] + 5
    y[:n_wild] += 1e4
    df, columns = make_training_df(spark, x, y)
    history = fit_huber(df, compute_moments(df, columns), [0.0])[0.0]
    assert [*history[-1].model.coefficients, history[-1].model.intercept] == approx(
        [2, -3, 0, 5], abs=1e-4
    )
    assert history[-1].sigma > 0 and all(
        a.objective >= b.objective for a, b in itertools.pairwise(history)
    )


def test_glm_summary_matches_mllib(spark, small_tables, assembled):
    model = GeneralizedLinearRegression(labelCol="rating").fit(assembled)
    summary = model.summary
    columns = (
        [*model.coefficients, model.intercept],
        summary.coefficientStandardErrors,
        summary.tValues,
    )
    expected = [
        (*row, summary.dispersion)
        for row in zip([*ALL_FEATURES, "intercept"], *columns)
    ]
    assert_same_rows(
        linear_models.gaussian_glm_summary(spark, small_tables).collect(),
        expected,
        1e-7,
    )


def test_glm_dispersion_is_accurate_for_near_exact_fit(spark):
    x = np.random.default_rng(2).normal(size=(80, 3))
    y = np.round(x @ [10.0, 20.0, -5.0], 6)
    df, columns = make_training_df(spark, x, y)
    expected = brute.rmse(brute.predict(brute.least_squares(x, y), x), y) ** 2 * 80 / 76
    assert glm_summary(df, compute_moments(df, columns))[0][-1] == approx(
        expected, rel=1e-6, abs=0
    )


@pytest.mark.parametrize("flaw", ["constant", "dependent", "too few rows"])
def test_rank_deficient_input_gives_optimal_fit_and_empty_glm_summary(spark, flaw):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3 if flaw == "too few rows" else 50, 3))
    x[:, 2] = {"constant": 0.1, "dependent": 0.3 * x[:, 0] - 7 * x[:, 1]}.get(
        flaw, x[:, 2]
    )
    y = rng.normal(size=len(x))
    df, columns = make_training_df(spark, x, y)
    moments = compute_moments(df, columns)
    expected_rmse = brute.rmse(brute.predict(brute.least_squares(x, y), x), y)
    assert fit_linear(moments).quality(moments).rmse == approx(expected_rmse, abs=1e-7)
    assert glm_summary(df, moments) == []


def test_large_feature_offset_preserves_precision(spark):
    x = np.random.default_rng(4).integers(0, 10, (500, 2)).astype(float)
    df, columns = make_training_df(spark, x + 1e9, x @ [1.5, -2.0])
    assert fit_linear(
        compute_moments(df.repartition(7), columns)
    ).coefficients == approx([1.5, -2.0])


@pytest.mark.parametrize("huge", [1e200, -1.7e308])
def test_fit_handles_values_that_overflow_when_squared(spark, huge):
    x = np.random.default_rng(6).normal(size=(200, 2))
    y = 3 * x[:, 0] + np.sin(np.arange(200))
    x[150, 1] = huge
    df, columns = make_training_df(spark, x, y)
    moments, (coefficients, intercept) = compute_moments(
        df, columns
    ), brute.least_squares(x / [1, huge], y)
    model = fit_linear(moments)
    assert [*np.multiply(model.coefficients, [1, huge]), model.intercept] == approx(
        [*coefficients, intercept]
    )
    assert model.quality(moments).rmse == approx(
        brute.rmse(x / [1, huge] @ coefficients + intercept, y)
    )
    assert np.isfinite([term[1:] for term in glm_summary(df, moments)]).all()


def test_non_finite_value_raises_error_with_column_name(spark):
    df, columns = make_training_df(
        spark, np.array([[1.0, np.inf], [2.0, 0.0], [4.0, 1.0]]), np.arange(3.0)
    )
    with pytest.raises(ValueError, match="values of x1 are"):
        fit_linear(compute_moments(df.coalesce(1), columns))


def test_grouped_moments_match_per_group_computation(spark):
    df = spark.range(0, 3000, numPartitions=5).selectExpr("id", "id * id % 17 AS y")
    values = np.array(df.collect(), dtype=float)
    for group_id, moments in enumerate(
        compute_moments_by_part(df, df.columns, df.id % 150, 150)
    ):
        assert moments.pack() == approx(
            Moments.of_block(df.columns, values[group_id::150]).pack(), abs=1e-6
        )


def test_fit_per_maker(spark, tables):
    rows_by_maker = defaultdict(list)
    global_fit = reference_ols_fit(tables)
    for row in brute.training(tables, NUTRITION_FEATURES):
        rows_by_maker[row["mfr"]].append(row)
    fits = linear_models.linear_fit_per_maker(spark, tables).collect()
    assert_same_rows(
        [fit[:2] for fit in fits],
        [(maker, len(rows)) for maker, rows in rows_by_maker.items()],
    )
    for fit in fits:
        x, y = brute.xy(rows_by_maker[fit.mfr], NUTRITION_FEATURES)
        assert fit.common_rmse == approx(brute.rmse(brute.predict(global_fit, x), y))
        if len(y) < 30:
            assert fit[3:] == (None, None, None)
        else:
            expected_rmse = brute.rmse(brute.predict(brute.least_squares(x, y), x), y)
            actual_rmse = brute.rmse(
                brute.predict((fit.coefficients, fit.intercept), x), y
            )
            assert [fit.own_rmse, actual_rmse] == approx(
                [expected_rmse, expected_rmse], abs=1e-9
            )
