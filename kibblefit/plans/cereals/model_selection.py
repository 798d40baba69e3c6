"""Model selection queries that compare regressors, penalties, features and preprocessing strategies."""

from __future__ import annotations

import itertools
from functools import partial, reduce
from operator import add, itemgetter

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
    UNKNOWN_MARKER,
)
from kibblefit.functions.expressions import feature_array
from kibblefit.models.comparison import (
    REGRESSORS,
    compare_predictions,
    fit_regressors,
    add_predictions,
)
from kibblefit.models.group_errors import FITS_SCHEMA, evaluate_fits, with_exact_errors
from kibblefit.models.linear import RegressionMetrics, fit_linear, evaluate_models
from kibblefit.models.moments import (
    Moments,
    compute_moments_by_group,
    compute_moments_by_part,
    compute_moments_by_table,
)
from kibblefit.models.tuning import (
    argmin_with_tolerance,
    run_resumable_search,
    fit_ridge_candidates,
)
from kibblefit.operators.frames import filter_complete_rows, create_local_df
from kibblefit.operators.splits import assign_folds
from kibblefit.plans.cereals.inputs import (
    read_holdout_rows,
    deduplicate_submissions,
    read_submissions,
    training_and_holdout_rows,
    read_training_rows,
)
from kibblefit.report import Report
from kibblefit.sources import storage

_RMSE_TOLERANCE = 1e-6


def best_regressor_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Score every complete submission with the regressor that has the lowest holdout RMSE.

    All six regressors are trained on the cereals table, and their holdout metrics are written to the report.
    Ties within tolerance go to the first in ``REGRESSORS``. The result is empty if no submission is rated.
    """
    with Report(spark, "best-regressor") as report:
        models = fit_regressors(
            read_training_rows(spark, tables, ALL_FEATURES),
            ALL_FEATURES,
            RATING,
            "cereal_id",
        )
        predictions_df = add_predictions(
            read_holdout_rows(spark, tables, ALL_FEATURES), models
        )
        metrics_df = compare_predictions(predictions_df, REGRESSORS, RATING)
        results = sorted(
            metrics_df.collect(), key=lambda result: REGRESSORS.index(result.regressor)
        )
        report.table("Hold-out errors", metrics_df.columns, results)
    best_index = argmin_with_tolerance(
        [result.rmse for result in results], _RMSE_TOLERANCE
    )
    if best_index is None:
        return create_local_df(
            spark, [], "submission_id bigint, regressor string, prediction double"
        )
    best_name = results[best_index].regressor
    scored_df = models[best_name].predict(
        filter_complete_rows(read_submissions(spark, tables), ALL_FEATURES)
    )
    return deduplicate_submissions(scored_df).select(
        "submission_id", F.lit(best_name).alias("regressor"), "prediction"
    )


def penalty_search_resumable(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Grid-search the nine penalty settings. Pass the same ``state`` directory to resume an interrupted search.

    Each result is persisted once, as soon as it is computed. The first setting with the lowest holdout RMSE is
    flagged as best.
    """
    trials = run_resumable_search(
        spark,
        state or storage.new_scratch_path(spark, "penalty-search"),
        list(itertools.product(REG_PARAMS, ELASTIC_NETS)),
        partial(training_and_holdout_rows, spark, tables, ALL_FEATURES),
        NUMERIC_COLUMNS,
    )
    results = list(
        map(
            itemgetter("reg_param", "elastic_net", "train_rmse", "holdout_rmse"), trials
        )
    )
    best_index = argmin_with_tolerance([holdout_rmse for *_, holdout_rmse in results])
    return create_local_df(
        spark,
        [
            (index + 1, *result, index == best_index)
            for index, result in enumerate(results)
        ],
        "grid_pos int, reg_param double, elastic_net double, train_rmse double, holdout_rmse double, is_best boolean",
    )


def best_penalty_per_maker(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the ridge penalty by holdout RMSE for each manufacturer with enough cereals and a rated submission."""

    def evaluate_penalties(
        manufacturer: str, train: Moments, holdout: Moments
    ) -> tuple | None:
        if train.n < MIN_MANUFACTURER_ROWS or not holdout.n:
            return None
        candidates = fit_ridge_candidates(train, REG_PARAMS)
        return (
            manufacturer,
            train.n,
            holdout.n,
            list(candidates),
            evaluate_fits(list(candidates.values()), holdout),
        )

    split_dfs = [
        df.dropna(subset="mfr")
        for df in training_and_holdout_rows(spark, tables, ALL_FEATURES)
    ]
    fits_df = compute_moments_by_group(split_dfs, "mfr", NUMERIC_COLUMNS).to_rows(
        evaluate_penalties,
        f"mfr string, n_train bigint, n_holdout bigint, reg_params array<double>, {FITS_SCHEMA}",
    )
    return with_exact_errors(
        fits_df, split_dfs[1], "mfr", NUMERIC_COLUMNS, spread_by=["submission_id"]
    ).selectExpr(
        "mfr",
        "n_train",
        "n_holdout",
        "reg_params[array_position(errors, array_min(errors)) - 1] AS reg_param",
        "array_min(errors) AS holdout_rmse",
    )


def cross_validated_predictions(
    spark: SparkSession, tables: str, n_folds: int = 5
) -> DataFrame:
    """Return each cereal's fold and its out-of-fold prediction from the linear model.

    Every cereal is tested once, so the error estimate does not depend on a single split. Each fold's RMSE and
    r2 are written to the report.
    """
    cereals_df = assign_folds(
        read_training_rows(spark, tables, NUTRITION_FEATURES), "cereal_id", n_folds
    )
    folds = dict(
        enumerate(
            compute_moments_by_part(
                cereals_df, [*NUTRITION_FEATURES, RATING], F.col("fold") - 1, n_folds
            ),
            1,
        )
    )
    models = {
        fold: fit_linear(
            reduce(add, (folds[other] for other in folds if other != fold))
        )
        for fold in folds
    }
    with Report(spark, "cross-validation") as report:
        fold_metrics = {
            fold: evaluate_models(
                [models[fold]], cereals_df.filter(F.col("fold") == fold), folds[fold]
            )
            for fold in folds
        }
        full_precision_rows = [
            (fold, *map(repr, metrics)) for fold, (metrics,) in fold_metrics.items()
        ]
        report.table("Folds", ["fold", *RegressionMetrics._fields], full_precision_rows)
    prediction = F.coalesce(
        *(
            F.when(F.col("fold") == fold, model.prediction())
            for fold, model in models.items()
        )
    )
    return cereals_df.select(
        "cereal_id", RATING, "fold", prediction.alias("prediction")
    )


def feature_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the linear model's training and holdout RMSE with all twelve features, and with each dropped in turn.

    The increase in RMSE measures that feature's contribution. All thirteen fits use the same rows; ``none`` is
    the baseline with no feature dropped.
    """
    split_dfs = training_and_holdout_rows(spark, tables, ALL_FEATURES)
    ablations = ("none", *ALL_FEATURES)
    moments = compute_moments_by_table(split_dfs, NUMERIC_COLUMNS)
    models = [
        fit_linear(moments[0].only([name for name in ALL_FEATURES if name != dropped]))
        for dropped in ablations
    ]
    errors = (
        [metrics.rmse for metrics in evaluate_models(models, *split)]
        for split in zip(split_dfs, moments, strict=True)
    )
    return create_local_df(
        spark,
        zip(ablations, *errors),
        "left_out string, train_rmse double, holdout_rmse double",
    )


def missing_marker_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the linear model with and without rows containing the -1 sentinel, and evaluate both on clean holdout rows.

    The source data encodes unknown amounts as -1, which biases a model that treats it as a regular number.
    """
    columns = [*NUTRITION_FEATURES, RATING]
    has_sentinel = F.array_contains(
        feature_array(NUTRITION_FEATURES), float(UNKNOWN_MARKER)
    )
    train_df = read_training_rows(spark, tables, NUTRITION_FEATURES).select(
        *columns, has_sentinel.cast("int").alias("part")
    )
    holdout_df = (
        read_holdout_rows(spark, tables, NUTRITION_FEATURES)
        .filter(~has_sentinel)
        .select(*columns, F.lit(2))
    )
    train_clean, train_sentinel, holdout = compute_moments_by_part(
        train_df.union(holdout_df), columns, F.col("part"), 3
    )
    strategies = {"as_number": train_clean + train_sentinel, "as_missing": train_clean}
    models = [fit_linear(train) for train in strategies.values()]
    fits = [
        (strategy, train.n, model.intercept, model.coefficients, metrics.rmse)
        for (strategy, train), model, metrics in zip(
            strategies.items(), models, evaluate_models(models, holdout_df, holdout)
        )
    ]
    schema = "treatment string, n_train bigint, intercept double, coefficients array<double>, holdout_rmse double"
    return create_local_df(spark, fits, schema)
