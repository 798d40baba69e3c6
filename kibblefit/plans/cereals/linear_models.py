"""Queries that fit, inspect and apply linear models of the rating."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import (
    ALL_FEATURES,
    ELASTIC_NETS,
    MIN_MANUFACTURER_ROWS,
    NUMERIC_COLUMNS,
    NUTRITION_FEATURES,
    RATING,
    REG_PARAMS,
)
from kibblefit.functions.expressions import all_finite
from kibblefit.models.group_errors import FITS_SCHEMA, evaluate_fits, with_exact_errors
from kibblefit.models.huber import fit_huber
from kibblefit.models.linear import (
    LinearModel,
    build_coefficient_table,
    fit_linear,
    glm_summary,
    penalised_loss,
    evaluate_models,
)
from kibblefit.models.moments import (
    Moments,
    compute_moments_by_group,
    compute_moments,
    compute_moments_by_table,
)
from kibblefit.operators.frames import create_local_df
from kibblefit.operators.ranking import top_n_per_group
from kibblefit.plans.cereals.inputs import (
    deduplicate_submissions,
    read_submissions,
    training_and_holdout_rows,
    compute_training_moments,
    read_training_rows,
)

_NONZERO_REG_PARAMS = tuple(reg_param for reg_param in REG_PARAMS if reg_param)
_L1_RATIOS = tuple(l1_ratio for l1_ratio in ELASTIC_NETS if l1_ratio)


def linear_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the least-squares coefficients of the rating on the eleven nutrition features.

    There is one row per feature, in its original units, and one for the intercept. Empty if no cereal is complete.
    """
    return build_coefficient_table(
        spark, compute_training_moments(spark, tables, NUTRITION_FEATURES)
    )


def linear_holdout_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the linear model's RMSE and r2 on the training and holdout sets.

    r2 is relative to each split's own mean rating. It may be negative, and is null if all ratings are equal.
    """
    train_df, holdout_df = training_and_holdout_rows(spark, tables, NUTRITION_FEATURES)
    train, holdout = compute_moments_by_table(
        [train_df, holdout_df], [*NUTRITION_FEATURES, RATING]
    )
    model = fit_linear(train)
    (train_metrics,), (holdout_metrics,) = evaluate_models(
        [model], train_df, train
    ), evaluate_models([model], holdout_df, holdout)
    split_metrics = [("train", *train_metrics), ("holdout", *holdout_metrics)]
    return create_local_df(
        spark, split_metrics, "side string, n_rows bigint, rmse double, r2 double"
    )


def score_what_if_recipes(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each submission's rating and count its features that fall outside the training range.

    Predictions are not clipped, and become less reliable as ``n_outside`` grows. Both columns are null for
    incomplete submissions.
    """
    train = compute_training_moments(spark, tables, NUTRITION_FEATURES)
    model = fit_linear(train)
    feature_ranges = zip(
        train.features, train.low[:-1].tolist(), train.high[:-1].tolist(), strict=True
    )
    n_outside = sum(
        (~F.col(name).between(low, high)).cast("int")
        for name, low, high in feature_ranges
    )
    can_score = all_finite(*NUTRITION_FEATURES) & F.lit(model.is_fitted)
    scored_df = read_submissions(spark, tables).select(
        "submission_id",
        F.when(can_score, model.prediction()).alias("prediction"),
        F.when(can_score, n_outside).alias("n_outside"),
    )
    return deduplicate_submissions(scored_df)


def largest_residuals(
    spark: SparkSession, tables: str, n_cereals: int = 100
) -> DataFrame:
    """Return the ``n_cereals`` cereals with the largest absolute residuals under the linear model.

    These ratings are worth checking for data errors. ``residual`` is rating minus prediction; ties are broken
    by lowest ID.
    """
    model = fit_linear(compute_training_moments(spark, tables, NUTRITION_FEATURES))
    residuals_df = model.predict(
        read_training_rows(spark, tables, NUTRITION_FEATURES)
    ).select(
        "cereal_id",
        "cereal_name",
        RATING,
        "prediction",
        (F.col(RATING) - F.col("prediction")).alias("residual"),
    )
    ranked_df = top_n_per_group(
        residuals_df, [F.abs("residual").desc(), F.asc("cereal_id")], n_cereals
    )
    return ranked_df.select("place", *residuals_df.columns)


def ridge_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coefficients of all twelve features under each ridge penalty, to show how they shrink.

    The penalty applies to standardised coefficients, so the units of a feature do not affect the predictions.
    """
    train = compute_training_moments(spark, tables, ALL_FEATURES)
    terms = [
        (reg_param, *term)
        for reg_param in _NONZERO_REG_PARAMS
        for term in fit_linear(train, reg_param).terms()
    ]
    return create_local_df(
        spark, terms, "reg_param double, term string, coefficient double"
    )


def elastic_net_fits(spark: SparkSession, tables: str) -> DataFrame:
    """Fit lasso and elastic-net models to convergence, to show which features are dropped.

    A dropped feature's coefficient is exactly 0. ``objective`` is the penalised loss that the fit minimises.
    """
    train = compute_training_moments(spark, tables, ALL_FEATURES)
    fits = []
    for penalty in itertools.product(_NONZERO_REG_PARAMS, _L1_RATIOS):
        model = fit_linear(train, *penalty)
        if model.is_fitted:
            n_nonzero = sum(map(bool, model.coefficients))
            objective = penalised_loss(model, train, *penalty)
            fits.append(
                (
                    *penalty,
                    train.n,
                    model.intercept,
                    model.coefficients,
                    n_nonzero,
                    objective,
                )
            )
    return create_local_df(
        spark,
        fits,
        "reg_param double, elastic_net double, n_train bigint, intercept double, coefficients array<double>, "
        "n_nonzero int, objective double",
    )


def huber_fits(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a Huber regression to convergence under each penalty, reducing the influence of outlier ratings.

    ``sigma`` is the fitted scale of the residuals; the loss is linear for residuals beyond ``1.35 * sigma``.
    """
    train_df = read_training_rows(spark, tables, ALL_FEATURES)
    train = compute_moments(train_df, NUMERIC_COLUMNS)
    fits = [
        (
            reg_param,
            train.n,
            fit.model.intercept,
            fit.model.coefficients,
            fit.sigma,
            fit.objective,
        )
        for reg_param, (*_, fit) in fit_huber(train_df, train, REG_PARAMS).items()
    ]
    return create_local_df(
        spark,
        fits,
        "reg_param double, n_train bigint, intercept double, coefficients array<double>, sigma double, "
        "objective double",
    )


def gaussian_glm_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the Gaussian generalised linear model's coefficients with their standard errors and t-values.

    The result is empty if the fit is not unique or there are too few cereals to estimate standard errors.
    """
    train_df = read_training_rows(spark, tables, ALL_FEATURES)
    terms = glm_summary(train_df, compute_moments(train_df, NUMERIC_COLUMNS))
    schema = "term string, coefficient double, std_error double, t_value double, dispersion double"
    return create_local_df(spark, terms, schema)


def linear_fit_per_maker(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear model per manufacturer and compare its RMSE with the global model's on the same rows.

    Manufacturers with fewer than thirty complete cereals report only the global model's RMSE. A feature that
    is constant within a manufacturer gets a coefficient of 0.
    """
    train_df = read_training_rows(spark, tables, NUTRITION_FEATURES)
    columns = [*NUTRITION_FEATURES, RATING]
    manufacturer_moments = compute_moments_by_group([train_df], "mfr", columns).stored()
    global_model = fit_linear(manufacturer_moments.total()[0])

    def fit_and_compare(manufacturer: str | None, moments: Moments) -> tuple:
        model = (
            fit_linear(moments)
            if moments.n >= MIN_MANUFACTURER_ROWS
            else LinearModel(moments.features)
        )
        return manufacturer, moments.n, evaluate_fits([global_model, model], moments)

    fits_df = manufacturer_moments.to_rows(
        fit_and_compare, f"mfr string, n_train bigint, {FITS_SCHEMA}"
    )
    return with_exact_errors(
        fits_df, train_df, "mfr", columns, spread_by=["cereal_id"]
    ).selectExpr(
        "mfr",
        "n_train",
        "errors[0] AS common_rmse",
        "errors[1] AS own_rmse",
        "fits[1].intercept AS intercept",
        "fits[1].coefficients AS coefficients",
    )
