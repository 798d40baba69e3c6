"""Compare tree models with an exact greedy reference tree, using holdout data where applicable."""

import itertools

import numpy as np
import pytest
from pytest import approx

from kibblefit.domain import ALL_FEATURES
from kibblefit.models import trees
from kibblefit.models.stumps import find_best_splits
from kibblefit.operators.layout import choose_partition_count
from kibblefit.plans.cereals import nonlinear_models
from kibblefit.plans.cereals.inputs import read_training_rows
from tests.support import brute_force as brute
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def greedy_errors(medium_tables):
    """Return the training and holdout RMSE of a depth-5 tree that evaluates every split threshold."""
    datasets = [
        brute.xy(load_rows(medium_tables, ALL_FEATURES), ALL_FEATURES)
        for load_rows in (brute.training, brute.holdout)
    ]
    return [brute.rmse(brute.greedy_tree(*datasets[0], x), y) for x, y in datasets]


def test_tree_node_statistics_match_training_rows(spark, tables):
    x, y = brute.xy(brute.training(tables, ALL_FEATURES), ALL_FEATURES)
    node_masks = {1: np.ones(len(y), bool)}
    predicted = np.zeros(len(y))
    for node in sorted(nonlinear_models.decision_tree_nodes(spark, tables).collect()):
        mask = node_masks.pop(node.node_no)
        assert (
            node.node_no < 64
            and node.n_rows == mask.sum() > 0
            and node.prediction == approx(y[mask].mean())
        )
        predicted[mask] = node.prediction
        if node.feature is not None:
            left_mask = x[:, ALL_FEATURES.index(node.feature)] <= node.threshold
            node_masks.update(
                {
                    2 * node.node_no: mask & left_mask,
                    2 * node.node_no + 1: mask & ~left_mask,
                }
            )
    assert not node_masks
    assert len(y) < 3000 or brute.rmse(predicted, y) <= 1.05 * brute.rmse(
        brute.greedy_tree(x, y, x), y
    )


@pytest.mark.parametrize(
    "query", ["boosted_trees_predictions", "random_forest_predictions"]
)
def test_ensembles_score_complete_submissions_within_rmse_tolerance(
    spark, medium_tables, greedy_errors, query
):
    result = getattr(nonlinear_models, query)(spark, medium_tables).collect()
    scores_by_id = {row.submission_id: row for row in result}
    submissions = brute.deduplicate(read_rows(medium_tables, "cereal_submissions"))
    assert len(result) == len(submissions)
    for submission in submissions:
        _, scored, prediction = scores_by_id[submission["submission_id"]]
        assert (
            scored
            == brute.is_finite(submission, ALL_FEATURES)
            == (prediction is not None)
        )
    holdout = brute.holdout(medium_tables, ALL_FEATURES)
    rmse = brute.rmse(
        [scores_by_id[row["submission_id"]].prediction for row in holdout],
        brute.xy(holdout, [])[1],
    )
    assert rmse <= 1.05 * greedy_errors[1]


def test_boosting_curve(spark, medium_tables, greedy_errors):
    curve = sorted(
        nonlinear_models.boosting_error_curve(spark, medium_tables).collect()
    )
    sizes = tuple(
        len(load_rows(medium_tables, ALL_FEATURES))
        for load_rows in (brute.training, brute.holdout)
    )
    assert [stage[:3] for stage in curve] == [
        (iteration, *sizes) for iteration in range(1, 21)
    ]
    assert all(a.train_rmse > b.train_rmse for a, b in itertools.pairwise(curve))
    assert (
        curve[-1].train_rmse <= greedy_errors[0]
        and curve[-1].holdout_rmse <= greedy_errors[1]
    )
    assert [stage for stage in curve if stage.is_best] == [
        min(curve, key=lambda stage: stage.holdout_rmse)
    ]


def test_feature_importance_ranks_strongest_predictors_first(spark, awkward_tables):
    ranking = nonlinear_models.ensemble_feature_importance(
        spark, awkward_tables
    ).collect()
    assert [row.place for row in ranking] == list(range(1, 13))
    assert {row.feature for row in ranking[:2]} == {"fiber", "sugars"}
    assert np.sum([row[2:] for row in ranking], axis=0) == approx([1, 1, 1])


def test_random_forest_is_independent_of_partitioning_and_row_order(
    spark, small_tables
):
    df = read_training_rows(spark, small_tables, ALL_FEATURES)
    predictions = []
    for input_df in (df, df.repartition(5, "mfr").sortWithinPartitions("rating")):
        with trees.training_set(
            input_df, ALL_FEATURES, "rating", "cereal_id"
        ) as training:
            forest = trees.fit_trees(training, trees.RANDOM_FOREST)
        predictions.append(
            dict(forest.predict(df).select("cereal_id", "prediction").collect())
        )
    assert predictions[0] == approx(predictions[1])


def test_partition_count_scales_sublinearly_with_row_count():
    assert [choose_partition_count(n_rows) for n_rows in (0, 60_000, 6_000_000)] == [
        1,
        6,
        60,
    ]


@pytest.mark.parametrize("labels", [[0.1, 0.7, 0.7, 0.1], [0.1, 0.1, 0.1, 0.1]])
def test_best_split_breaks_ties_by_lowest_threshold(spark, labels):
    df = spark.createDataFrame(
        [(x, 5, y) for x, y in enumerate(labels)] * 3, "x int, constant int, y double"
    )
    assert [
        split[:2] for split in find_best_splits(df, ["x", "constant"], "y").collect()
    ] == [("x", 0.5)]
