"""Queries that evaluate the estimates logged by external models against the actual ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibblefit.domain import RATING
from kibblefit.functions.aggregates import r2, rmse
from kibblefit.functions.expressions import all_finite
from kibblefit.operators.frames import filter_complete_rows
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.plans.cereals.inputs import read_training_rows
from kibblefit.sources.tables import read_table

_RMSE_REL_TOLERANCE = 1e-9


def estimate_metrics_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return each logged model's RMSE and r2, with counts of evaluated and skipped estimates.

    An estimate is evaluated only if both it and its cereal's rating are finite. Duplicate records count once.
    """
    estimates_df = _join_actual_ratings(
        spark, tables, read_table(spark, tables, "rating_estimates"), "left"
    )
    return (
        estimates_df.withColumn(RATING, F.when(all_finite("prediction"), F.col(RATING)))
        .groupBy("model_name")
        .agg(
            F.count(RATING).alias("n_used"),
            F.count_if(F.col(RATING).isNull()).alias("n_skipped"),
            rmse(RATING, "prediction").alias("rmse"),
            r2(RATING, "prediction").alias("r2"),
        )
    )


def best_model_per_maker(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logged model with the lowest RMSE for each manufacturer, breaking ties by model name."""
    estimates_df = filter_complete_rows(
        read_table(spark, tables, "rating_estimates"), ["prediction"]
    ).dropna(subset="model_name")
    metrics_df = (
        _join_actual_ratings(spark, tables, estimates_df, "inner")
        .groupBy("mfr", "model_name")
        .agg(rmse(RATING, "prediction").alias("rmse"), F.count("*").alias("n_used"))
        .withColumn("lowest", F.min("rmse").over(Window.partitionBy("mfr")))
    )
    is_within_tolerance = F.col("rmse") <= F.col("lowest") * (1 + _RMSE_REL_TOLERANCE)
    best_model = F.min(
        F.when(is_within_tolerance, F.struct("model_name", "rmse", "n_used"))
    )
    best_models_df = metrics_df.groupBy("mfr").agg(
        best_model.alias("winner"), F.count("*").alias("n_models")
    )
    return best_models_df.select("mfr", "winner.*", "n_models")


def _join_actual_ratings(
    spark: SparkSession, tables: str, estimates_df: DataFrame, how: str
) -> DataFrame:
    """Deduplicate the estimates and join the manufacturer and rating from cereals with a finite rating."""
    return lookup_join(
        estimates_df.select(
            "estimate_id", "cereal_id", "model_name", "prediction"
        ).distinct(),
        read_training_rows(spark, tables, features=[]).select(
            "cereal_id", "mfr", RATING
        ),
        ["cereal_id"],
        spread_by=["estimate_id"],
        how=how,
        key_counts=count_by(estimates_df, ["cereal_id"], "n"),
    )
