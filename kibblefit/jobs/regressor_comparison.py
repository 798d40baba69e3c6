"""Train six types of rating regressor on the same split and report error metrics for each."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import ALL_FEATURES, DEFAULT_SEED, RATING
from kibblefit.functions.expressions import feature_array
from kibblefit.jobs.cereal_intake import assign_splits, ingest_cereals
from kibblefit.models.comparison import (
    REGRESSORS,
    compare_predictions,
    fit_regressors,
    add_predictions,
)
from kibblefit.models.linear import RegressionMetrics
from kibblefit.operators.frames import create_local_df
from kibblefit.operators.splits import SPLIT_COL, TEST, TRAIN
from kibblefit.report import Report
from kibblefit.sources import storage

_RESULT_SCHEMA = "regressor string, n_usable bigint, n_test bigint, train_rmse double, test_rmse double, test_r2 double"
_PREDICTION_PREVIEW_ROWS = 100


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    skip_unknown: bool = False,
) -> DataFrame:
    """Return one row per regressor. ``<output>/test_predictions`` gets the test lines with a column for each."""
    with Report(spark, "regressor-comparison", output) as report:
        cereals = assign_splits(
            ingest_cereals(spark, source, ALL_FEATURES, report, skip_unknown), seed
        )
        train_df, test_df = (
            cereals.filter(F.col(SPLIT_COL) == split) for split in (TRAIN, TEST)
        )
        models = fit_regressors(train_df, ALL_FEATURES, RATING, "line_id", seed)
        report.lap(f"Trained {len(models)} regressors")

        features = feature_array(ALL_FEATURES).alias("features")
        scored_test_df = add_predictions(test_df, models).select(
            "line_id", features, RATING, *REGRESSORS
        )
        test_predictions = storage.write_table(
            scored_test_df, f"{report.folder}/test_predictions"
        )
        report.preview("Test predictions", test_predictions, _PREDICTION_PREVIEW_ROWS)

        predictions = add_predictions(train_df, models).select(
            SPLIT_COL, RATING, *REGRESSORS
        )
        predictions = predictions.union(
            test_predictions.select(F.lit(TEST), RATING, *REGRESSORS)
        )
        metrics = defaultdict(lambda: RegressionMetrics(0, None, None))
        for split, name, *values in compare_predictions(
            predictions, REGRESSORS, RATING, by=[SPLIT_COL]
        ).collect():
            metrics[split, name] = RegressionMetrics(*values)
        rows = []
        for name in REGRESSORS:
            train, test = metrics[TRAIN, name], metrics[TEST, name]
            rows.append(
                (
                    name,
                    train.n_rows + test.n_rows,
                    test.n_rows,
                    train.rmse,
                    test.rmse,
                    test.r2,
                )
            )
        result = create_local_df(spark, rows, _RESULT_SCHEMA)
        report.table("Regressors", result.columns, rows)
        report.lap("Judged the regressors")
    return result
