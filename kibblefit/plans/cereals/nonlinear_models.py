"""Isotonic regression, decision tree and tree ensemble models of the cereal rating."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kibblefit.domain import ALL_FEATURES, NUMERIC_COLUMNS, RATING
from kibblefit.functions.expressions import all_finite
from kibblefit.models import trees
from kibblefit.models.isotonic import fit_isotonic
from kibblefit.models.stumps import find_best_splits
from kibblefit.models.tuning import argmin_with_tolerance
from kibblefit.operators.concurrency import run_concurrently
from kibblefit.operators.frames import create_local_df
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.plans.cereals.inputs import (
    read_cereals,
    read_holdout_rows,
    deduplicate_submissions,
    read_submissions,
    read_training_rows,
)
from kibblefit.sources import storage


def isotonic_rating_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean rating and the isotonic (non-decreasing) fit for each calories value."""
    model = fit_isotonic(read_cereals(spark, tables), "calories", RATING)
    return model.predict(model.points, "fitted").withColumnRenamed(
        "mean_label", "mean_rating"
    )


def isotonic_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each submission's rating from calories alone using isotonic regression.

    Predictions are linearly interpolated between training values and constant outside their range.
    """
    model = fit_isotonic(read_cereals(spark, tables), "calories", RATING)
    return model.predict(
        deduplicate_submissions(read_submissions(spark, tables)).select(
            "submission_id", "calories"
        )
    )


def best_split_per_feature(spark: SparkSession, tables: str) -> DataFrame:
    """Find each feature's best split threshold for predicting the rating.

    Every midpoint between adjacent values is evaluated. ``gain`` is the reduction in rating variance.
    """
    return find_best_splits(
        read_training_rows(spark, tables, ALL_FEATURES), ALL_FEATURES, RATING
    )


def decision_tree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a depth-5 decision tree for the rating, and return its nodes as readable rules.

    The root is node 1. Node ``i`` routes rows at or below its threshold to ``2i`` and the rest to ``2i + 1``.
    Leaf nodes have a null feature.
    """
    with _build_training_set(spark, tables) as training_set:
        tree = trees.fit_trees(training_set, trees.DECISION_TREE)
    nodes = trees.save_tree(spark, tree, storage.new_scratch_path(spark, "rating-tree"))
    return create_local_df(
        spark,
        nodes,
        "node_no int, feature string, threshold double, n_rows bigint, prediction double",
    )


def boosted_trees_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each submission's rating with 20 boosted trees. Incomplete submissions are not scored."""
    return _score_new_recipes(spark, tables, trees.BOOSTED_TREES)


def random_forest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each submission's rating with a 20-tree random forest. Incomplete submissions are not scored."""
    return _score_new_recipes(spark, tables, trees.RANDOM_FOREST)


def boosting_error_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training and holdout RMSE after each boosting round, for tuning the number of trees."""
    schema = "round_no int, n_train bigint, n_holdout bigint, train_rmse double, holdout_rmse double, is_best boolean"
    with _build_training_set(spark, tables) as training_set:
        if not training_set.n_rows:
            return create_local_df(spark, [], schema)
        model = trees.fit_trees(training_set, trees.BOOSTED_TREES)
        train_errors = trees.compute_staged_rmse(model, training_set)
    holdout = checkpoint_and_measure(
        read_holdout_rows(spark, tables, ALL_FEATURES).select(*NUMERIC_COLUMNS)
    )
    holdout_errors = (
        trees.compute_staged_rmse(model, holdout.rows)
        if holdout.n_rows
        else [None] * len(train_errors)
    )
    best_index = argmin_with_tolerance(holdout_errors)
    round_metrics = [
        (index + 1, training_set.n_rows, holdout.n_rows, *errors, index == best_index)
        for index, errors in enumerate(zip(train_errors, holdout_errors, strict=True))
    ]
    return create_local_df(spark, round_metrics, schema)


def ensemble_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by importance (share of error reduction), averaged over the random forest and boosted trees."""
    kinds = (trees.RANDOM_FOREST, trees.BOOSTED_TREES)
    with _build_training_set(spark, tables) as training_set:
        models = run_concurrently(
            spark,
            {kind: partial(trees.fit_trees, training_set, kind) for kind in kinds},
        )
    rf_importance, gbt_importance = (models[kind].importances() for kind in kinds)
    mean_importance = {
        feature: (rf_importance[feature] + gbt_importance[feature]) / 2
        for feature in rf_importance
    }
    ranked = enumerate(
        sorted(mean_importance, key=mean_importance.get, reverse=True), start=1
    )
    return create_local_df(
        spark,
        [
            (
                rank,
                feature,
                mean_importance[feature],
                rf_importance[feature],
                gbt_importance[feature],
            )
            for rank, feature in ranked
        ],
        "place int, feature string, importance double, forest_importance double, boosted_importance double",
    )


def _build_training_set(
    spark: SparkSession, tables: str
) -> AbstractContextManager[trees.TrainingSet]:
    return trees.training_set(
        read_training_rows(spark, tables, ALL_FEATURES),
        ALL_FEATURES,
        RATING,
        "cereal_id",
    )


def _score_new_recipes(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    with _build_training_set(spark, tables) as training_set:
        model = trees.fit_trees(training_set, kind)
    is_scored = all_finite(*ALL_FEATURES).alias("scored")
    return deduplicate_submissions(
        model.predict(read_submissions(spark, tables)).select(
            "submission_id", is_scored, "prediction"
        )
    )
