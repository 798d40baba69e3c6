"""Aggregates for model metrics and summary statistics. All support map-side aggregation and streaming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibblefit.functions.scores import class_code_mse

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def squared_error(label_col: str, prediction_col: str) -> Column:
    error = F.col(label_col) - F.col(prediction_col)
    return error * error


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return the root mean squared error, or null for empty input."""
    return F.sqrt(F.avg(squared_error(label_col, prediction_col)))


def r2(label_col: str, prediction_col: str) -> Column:
    """Return the coefficient of determination, or null if the label is constant."""
    return 1.0 - F.try_divide(
        F.avg(squared_error(label_col, prediction_col)), F.var_pop(label_col)
    )


def classification_metrics(
    actual: Column, predicted: Column, probabilities: Column, loss: Column
) -> list[Column]:
    """Compute ``n_used``, ``log_loss``, ``accuracy`` and ``mse`` from class codes; a null code counts as incorrect."""
    return [
        F.count("*").alias("n_used"),
        F.avg(loss).alias("log_loss"),
        F.avg(F.when(predicted == actual, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(class_code_mse(probabilities, actual)).alias("mse"),
    ]


def approx_summary_stats(
    value_col: str, count_alias: str, accuracy: int
) -> list[Column]:
    """Compute exact count, mean, stddev, min and max, plus approximate quartiles with rank error ``1 / accuracy``."""
    quartiles = F.percentile_approx(value_col, list(QUARTILES.values()), accuracy)
    return [
        F.count(value_col).alias(count_alias),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std_dev"),
        F.min(value_col).alias("minimum"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max(value_col).alias("maximum"),
    ]
