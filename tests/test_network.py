import functools
import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from kibblefit.domain import AGE_CLASS, AGE_INPUTS
from kibblefit.models import descent, network
from kibblefit.models.classifier import Classifier
from kibblefit.models.network import NetworkSettings
from kibblefit.models.wide_network import WideNetwork
from kibblefit.operators import blocks
from kibblefit.plans.dogs import age_network
from kibblefit.plans.dogs.inputs import read_dogs, read_unique_arrivals
from kibblefit.session import BROADCAST_BYTES
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_query_plan, settings
from tests.support.tables import read_rows


def read_labelled_rows(tables):
    return [
        dog for dog in read_rows(tables, "dog_register") if dog[AGE_CLASS] is not None
    ]


def get_input_features(dog):
    return tuple(dog[name] for name in AGE_INPUTS)


@pytest.mark.parametrize("one_hot", [False, True])
def test_gradient_matches_finite_differences(one_hot):
    rng = np.random.default_rng(0)
    block = np.column_stack(
        [rng.integers(0, 4, (40, 2)), rng.integers(0, 3, 40), rng.uniform(1, 9, 40)]
    )
    n_inputs, one_hot_offsets = (8, np.array([0, 4])) if one_hot else (2, None)
    arch = network.NetworkArchitecture(
        (n_inputs, 5, 4, 3), one_hot_offsets, np.ones(2), np.ones(2)
    )
    params = arch.untrained(np.ones(3), seed=1)
    loss_diffs = [
        (
            arch.loss_and_gradient(params + delta, block)[0]
            - arch.loss_and_gradient(params - delta, block)[0]
        )
        for delta in np.eye(len(params)) * 1e-6
    ]
    assert arch.loss_and_gradient(params, block)[1:] == approx(
        np.array(loss_diffs) / 2e-6, abs=1e-5
    )


@pytest.mark.parametrize("one_hot", [False, True])
def test_classifier_learns_xor(spark, one_hot):
    samples = [
        (a, b, "same" if a == b else "different")
        for a in ("x", None)
        for b in ("x", None)
    ] * 500
    df = spark.createDataFrame(samples, "a string, b string, verdict string")
    classifier = Classifier.fit(
        df, ["a", "b"], "verdict", NetworkSettings(one_hot=one_hot, max_passes=30)
    )
    metrics = classifier.evaluate(
        classifier.judge(classifier.predict(df, spread_by=["a"]))
    )
    assert metrics["accuracy"] == 1 and metrics["log_loss"] == approx(
        classifier.network.losses[-1], abs=1e-9
    )
    assert len(classifier.network.losses) <= 31


@pytest.mark.parametrize(
    "losses, settled",
    [
        ([2.0, 1.9, 1.8, 1.7, 1.6], False),
        ([2.0, 1.5, 1.5001, 1.5, 1.4999], False),
        ([2.0, *np.linspace(1.5, 1.499, 40)], False),
        ([2.0] * 40, False),
        ([2.0, *[1.5, 1.51] * 9], False),
        ([2.0, *[1.5, 1.51] * 11], True),
    ],
)
def test_converges_once_loss_decreases_then_plateaus(losses, settled):
    assert (
        descent.has_converged(
            losses, NetworkSettings.tolerance, NetworkSettings.patience
        )
        == settled
    )


@pytest.mark.parametrize("one_hot", [False, True])
def test_early_stopping_loss_is_close_to_full_training(
    spark, medium_tables, monkeypatch, one_hot
):
    # Aggregate each pass on the driver over the collected rows, because a thousand Spark jobs would take minutes.
    collect_cached = functools.cache(lambda df: df.toPandas().to_numpy(float))
    monkeypatch.setattr(
        network,
        "aggregate_blocks",
        lambda df, summarise, **_: summarise(collect_cached(df)),
    )
    early_stop_losses, full_losses = (
        Classifier.fit(
            read_dogs(spark, medium_tables), AGE_INPUTS, AGE_CLASS, config
        ).network.losses
        for config in (
            NetworkSettings(one_hot=one_hot),
            NetworkSettings(one_hot=one_hot, patience=1000),
        )
    )
    assert early_stop_losses[-1] <= 1.002 * full_losses[-1]


def test_second_order_optimizer_reaches_first_order_loss_in_fewer_passes(
    spark, medium_tables, monkeypatch
):
    dogs_df = read_dogs(spark, medium_tables)
    damped_losses = Classifier.fit(dogs_df, AGE_INPUTS, AGE_CLASS).network.losses
    collect_cached = functools.cache(lambda df: df.toPandas().to_numpy(float))
    monkeypatch.setattr(
        network,
        "aggregate_blocks",
        lambda df, summarise, **_: summarise(collect_cached(df)),
    )
    monkeypatch.setattr(network, "_FEW_PARAMETERS", 0)
    rprop_losses = Classifier.fit(
        dogs_df, AGE_INPUTS, AGE_CLASS, NetworkSettings(patience=1000)
    ).network.losses
    assert (
        len(damped_losses) < 200 < len(rprop_losses) == 1001
        and damped_losses[-1] <= 1.002 * rprop_losses[-1]
    )


def test_training_curve(spark, medium_tables):
    dogs = read_labelled_rows(medium_tables)
    codes = brute.code_lists(dogs)
    curve = age_network.age_network_training_curve(spark, medium_tables).collect()
    assert [row[:3] for row in curve] == [
        (epoch, len(dogs), len(codes[AGE_CLASS])) for epoch in range(len(curve))
    ]
    baseline = age_network.age_frequency_baseline(spark, medium_tables).collect()
    losses = [row.train_loss for row in curve]
    assert min(losses) >= sum(row.n_dogs * row.least_loss for row in baseline) / len(
        dogs
    )
    assert losses[-1] < losses[0] and losses[-1] <= brute.logistic_loss(
        dogs, dogs, codes
    )


def test_imputes_missing_owner_ages(spark, tables):
    train = read_labelled_rows(tables)
    codes = brute.code_lists(train)
    result = age_network.predict_missing_owner_age(spark, tables).collect()
    by_id = {row.entry_id: row for row in result}
    by_inputs = {}
    register = read_rows(tables, "dog_register")
    assert len(result) == len(register)
    for dog in register:
        row = by_id[dog["entry_id"]]
        assert (
            row.scored
            == all(dog[name] in codes[name] for name in AGE_INPUTS)
            == (row.probabilities is not None)
        )
        assert (
            by_inputs.setdefault(get_input_features(dog), row.probabilities)
            == row.probabilities
        )
        predicted_class = (
            list(codes[AGE_CLASS])[np.argmax(row.probabilities)] if row.scored else None
        )
        assert (row[AGE_CLASS], row.filled_class) == (
            dog[AGE_CLASS],
            dog[AGE_CLASS] or predicted_class,
        )
        assert not row.scored or math.isclose(sum(row.probabilities), 1)
    loss = -np.mean(
        np.log(
            [
                by_id[dog["entry_id"]].probabilities[codes[AGE_CLASS][dog[AGE_CLASS]]]
                for dog in train
            ]
        )
    )
    assert loss <= 1.01 * brute.logistic_loss(train, train, codes)


def test_one_hot_network_beats_majority_class_baseline_on_arrivals(
    spark, medium_tables, caplog
):
    with caplog.at_level("INFO", "kibblefit"):
        result = age_network.age_network_one_hot(spark, medium_tables).collect()
    arrivals = {
        dog["arrival_id"]: dog for dog in read_rows(medium_tables, "dog_arrivals")
    }
    class_counts = Counter(dog[AGE_CLASS] for dog in read_labelled_rows(medium_tables))
    by_inputs = {}
    assert sorted(row.arrival_id for row in result) == sorted(arrivals)
    for row in result:
        assert row.actual_class == arrivals[row.arrival_id][AGE_CLASS] and math.isclose(
            sum(row.probabilities), 1
        )
        assert row.predicted_class == sorted(class_counts)[np.argmax(row.probabilities)]
        assert (
            by_inputs.setdefault(
                get_input_features(arrivals[row.arrival_id]), row.probabilities
            )
            == row.probabilities
        )
    labelled = [row for row in result if row.actual_class is not None]
    accuracy = sum(row.predicted_class == row.actual_class for row in labelled) / len(
        labelled
    )
    assert accuracy > 1.2 * np.mean(
        [row.actual_class == class_counts.most_common(1)[0][0] for row in labelled]
    )
    assert f"accuracy={accuracy}" in caplog.text


@pytest.mark.parametrize("one_hot", [False, True])
def test_predictions_invariant_to_partitioning_reload_and_join_plan(
    spark, awkward_tables, tmp_path, request, one_hot
):
    def collect_predictions(model):
        return sorted(
            model.predict(dogs_df, spread_by=["entry_id"])
            .select("entry_id", "probabilities")
            .collect()
        )

    dogs_df = read_dogs(spark, awkward_tables)
    config = NetworkSettings(one_hot=one_hot, max_passes=3)
    expected = collect_predictions(
        Classifier.fit(dogs_df, AGE_INPUTS, AGE_CLASS, config)
    )
    request.getfixturevalue("large_scale_plans")
    Classifier.fit(dogs_df.repartition(5), AGE_INPUTS, AGE_CLASS, config).save(
        spark, f"{tmp_path}/model"
    )
    assert collect_predictions(Classifier.load(spark, f"{tmp_path}/model")) == expected


@pytest.mark.parametrize("one_hot", [False, True])
def test_predictions_invariant_to_arrow_batch_size(spark, one_hot):
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(size=shape) for shape in ((8 if one_hot else 2, 10), (11, 8), (9, 9))
    ]
    probabilities_col = network.Network(layers, [7], one_hot, 0, []).probabilities(
        ["code"]
    )
    distinct_predictions = set()
    for batch_size in ("1", "13", "1000"):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            df = (
                spark.range(200)
                .selectExpr("int(id % 7) AS code")
                .select("code", probabilities_col)
            )
            distinct_predictions |= {
                (code, *probabilities) for code, probabilities in df.collect()
            }
    assert len(distinct_predictions) == 7


def test_executor_side_gradient_aggregation_gives_same_losses(
    spark, awkward_tables, monkeypatch
):
    dogs_df = read_dogs(spark, awkward_tables)
    config = NetworkSettings(one_hot=True, max_passes=3)
    expected = Classifier.fit(dogs_df, AGE_INPUTS, AGE_CLASS, config).network.losses
    monkeypatch.setattr(blocks, "_DIRECTLY_MERGED_NUMBERS", 0)
    assert Classifier.fit(
        dogs_df, AGE_INPUTS, AGE_CLASS, config
    ).network.losses == approx(expected)


def test_single_class_is_predicted_with_probability_one(spark):
    df = spark.createDataFrame(
        [("x", "only"), ("y", "only"), ("unseen", None)], "a string, verdict string"
    )
    predictions_df = Classifier.fit(df, ["a"], "verdict").predict(df, spread_by=["a"])
    assert dict(predictions_df.select("a", "probabilities").collect()) == {
        "x": [1.0],
        "y": [1.0],
        "unseen": None,
    }


def test_weights_over_broadcast_limit_are_joined_with_same_predictions(
    spark, awkward_tables, tmp_path
):
    def collect_predictions(model):
        return (
            model.predict(arrivals_df, spread_by=["arrival_id"])
            .select("arrival_id", "probabilities")
            .collect()
        )

    dogs_df = read_dogs(spark, awkward_tables)
    config = NetworkSettings(one_hot=True, max_passes=3)
    arrivals_df = read_unique_arrivals(spark, awkward_tables, AGE_INPUTS)
    broadcast_model = Classifier.fit(dogs_df, AGE_INPUTS, AGE_CLASS, config)
    with settings(spark, {BROADCAST_BYTES: "1k"}):
        Classifier.fit(dogs_df, AGE_INPUTS, AGE_CLASS, config).save(
            spark, f"{tmp_path}/model"
        )
    wide_model = Classifier.load(spark, f"{tmp_path}/model")
    assert isinstance(
        wide_model.network, WideNetwork
    ) and wide_model.network.losses == approx(broadcast_model.network.losses)
    assert_same_rows(
        collect_predictions(wide_model), collect_predictions(broadcast_model)
    )


def test_fit_rejects_too_many_classes(spark):
    df = spark.range(100).selectExpr("'x' AS a", "string(id) AS verdict")
    with settings(spark, {BROADCAST_BYTES: "1k"}), pytest.raises(
        ValueError, match="100 classes of verdict"
    ):
        Classifier.fit(df, ["a"], "verdict")


def test_unseen_class_counts_as_misclassification(spark):
    schema = "a string, verdict string"
    classifier = Classifier.fit(
        spark.createDataFrame([("x", "old")], schema), ["a"], "verdict"
    )
    df = spark.createDataFrame(
        [("x", "old")] * 5 + [("x", "new")] * 5 + [("x", None)], schema
    )
    metrics = classifier.evaluate(
        classifier.judge(classifier.predict(df, spread_by=["a"]))
    )
    assert metrics == {
        "n_used": 10,
        "accuracy": 0.5,
        "n_without_loss": 5,
        "log_loss": 0,
        "mse": 1,
    }


def test_predict_avoids_python_udf_on_input_rows(spark, small_tables):
    dogs_df = read_dogs(spark, small_tables)
    model = Classifier.fit(
        dogs_df, AGE_INPUTS, AGE_CLASS, NetworkSettings(max_passes=2)
    )
    joined_df, udf_df = (
        f(dogs_df, spread_by=["entry_id"])
        for f in (model.predict, model.predict_row_by_row)
    )
    assert "Python" not in get_query_plan(joined_df) and "Python" in get_query_plan(
        udf_df
    )
    assert sorted(joined_df.collect()) == sorted(udf_df.collect())
