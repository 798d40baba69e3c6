"""Exact decision stumps (depth-1 trees). Every threshold of every feature is evaluated; MLlib only samples them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.operators.frames import unpivot_columns
from kibblefit.operators.running import add_running_totals
from kibblefit.operators.sizing import checkpoint_and_measure

# Gains that differ by less than floating-point error are treated as ties.
_TIE_TOLERANCE = 1e-12


def find_best_splits(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Find the midpoint threshold that most reduces label variance for each feature with two or more distinct values.

    Rows at or below the threshold go left, and ties are broken by the lowest threshold. All values must be finite.
    """
    unpivoted_df = unpivot_columns(df, features, "double", keep=[label])
    value_stats = checkpoint_and_measure(
        unpivoted_df.groupBy("column_name", "value").agg(
            F.count("*").alias("n"), F.sum(label).alias("mass")
        )
    )
    n_left = F.col("n_before")
    n_right = F.col("n_total") - F.col("n_before")
    mean_left = F.try_divide("mass_before", n_left)
    mean_right = (F.col("mass_total") - F.col("mass_before")) / n_right
    candidates_df = (
        add_running_totals(value_stats, ["column_name"], "value", ["n", "mass"])
        .filter(n_left > 0)
        .select(
            F.col("column_name").alias("feature"),
            (F.col("previous_value") / 2 + F.col("value") / 2).alias("threshold"),
            (
                n_left
                / F.col("n_total")
                * n_right
                / F.col("n_total")
                * (mean_left - mean_right) ** 2
            ).alias("gain"),
            n_left.alias("n_left"),
            n_right.alias("n_right"),
            mean_left.alias("mean_left"),
            mean_right.alias("mean_right"),
        )
    )
    best_gains_df = candidates_df.groupBy("feature").agg(
        F.max("gain").alias("best_gain")
    )
    tolerance = (
        F.col("best_gain") * _TIE_TOLERANCE + (F.col("mean_left") * _TIE_TOLERANCE) ** 2
    )
    return (
        candidates_df.join(F.broadcast(best_gains_df), "feature")
        .filter(F.col("gain") >= F.col("best_gain") - tolerance)
        .groupBy("feature")
        .agg(F.min(F.struct(*candidates_df.columns[1:])).alias("split"))
        .select("feature", "split.*")
    )
