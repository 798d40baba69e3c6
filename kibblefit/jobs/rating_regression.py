"""Fit a linear regression of rating on eleven nutrition features, evaluate it on held-out rows and predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import DEFAULT_SEED, NUTRITION_FEATURES, RATING, WHAT_IF_FOOD
from kibblefit.functions.expressions import feature_array
from kibblefit.jobs.cereal_intake import summarize_splits, assign_splits, ingest_cereals
from kibblefit.models.linear import (
    LinearModel,
    RegressionMetrics,
    fit_linear,
    evaluate_models,
    save_model,
)
from kibblefit.operators.splits import SPLIT_COL, TEST, TRAIN
from kibblefit.report import Report
from kibblefit.sources import storage

_PREDICTION_PREVIEW_ROWS = 100


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    skip_unknown: bool = False,
) -> DataFrame:
    """Write ``<output>/model.json`` and ``<output>/predictions``, and return one prediction per valid row."""
    with Report(spark, "rating-regression", output) as report:
        cereals = assign_splits(
            ingest_cereals(spark, source, NUTRITION_FEATURES, report, skip_unknown),
            seed,
        )
        model, _, _ = fit_and_evaluate(cereals, report)
        save_model(spark, model, f"{report.folder}/model.json")

        features = feature_array(NUTRITION_FEATURES).alias("features")
        scored_df = model.predict(cereals).select(
            "cereal_name", features, RATING, SPLIT_COL, "prediction"
        )
        predictions = storage.write_table(scored_df, f"{report.folder}/predictions")
        report.preview(
            "Test predictions",
            predictions.filter(F.col(SPLIT_COL) == TEST).drop(SPLIT_COL),
            _PREDICTION_PREVIEW_ROWS,
        )
        report.lap("Stored the predictions")
    return predictions


def fit_and_evaluate(
    cereals: DataFrame, report: Report
) -> tuple[LinearModel, RegressionMetrics, RegressionMetrics]:
    """Fit least squares on the training split and compute train and test metrics, in one pass over pre-split rows."""
    splits = summarize_splits(cereals, NUTRITION_FEATURES)
    model = fit_linear(splits[TRAIN].moments)
    train_metrics, test_metrics = (
        evaluate_models([model], *splits[name])[0] for name in (TRAIN, TEST)
    )
    report.figures("Training side", **train_metrics._asdict())
    report.figures("Test side", **test_metrics._asdict())
    report.table("Model", ["term", "coefficient"], model.terms())
    what_if_features = dict(zip(NUTRITION_FEATURES, WHAT_IF_FOOD, strict=True))
    report.figures(
        "What-if food",
        **what_if_features,
        predicted_rating=model.predict_one(WHAT_IF_FOOD),
    )
    report.lap("Fitted and judged the model")
    return model, train_metrics, test_metrics
