"""Exact summary statistics (count, mean, standard deviation, min, max, quartiles) and distribution comparisons.

Rows are first aggregated to a count per distinct value, so even a heavily skewed value takes up
only one row. Quartiles are then derived from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.functions.aggregates import QUARTILES
from kibblefit.functions.expressions import all_finite
from kibblefit.operators.frames import create_local_df, unpivot_columns
from kibblefit.operators.joins import count_by
from kibblefit.operators.running import add_running_totals
from kibblefit.operators.sizing import checkpoint_and_measure


def summarize_counts(
    counts_df: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute summary statistics per ``by`` group from a frequency table with one row per value.

    Each quartile is the smallest value whose cumulative frequency reaches the corresponding fraction.
    """
    x, n = F.col(value_col), F.col(count_col)
    table = checkpoint_and_measure(
        counts_df.select(
            *by, value_col, count_col, (x.cast("double") * n).alias("_mass")
        )
    )
    cumulative_df = add_running_totals(table, by, value_col, [count_col, "_mass"])
    n_total = F.col(f"{count_col}_total")
    n_cumulative = F.col(f"{count_col}_before") + n
    deviation = F.when(n == n_total, 0.0).otherwise(
        x - F.try_divide("_mass_total", n_total)
    )
    return cumulative_df.groupBy(*by).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("n_values"),
        F.try_divide(F.sum("_mass"), F.sum(n)).alias("mean"),
        F.when(
            F.sum(n) > 1, F.sqrt(F.sum(n * deviation * deviation) / (F.sum(n) - 1))
        ).alias("std_dev"),
        F.min(x).alias("minimum"),
        *(
            F.min(F.when(n_cumulative >= n_total * fraction, x)).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(x).alias("maximum"),
    )


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise each numeric column's finite values in one row. ``n_values`` is 0 for a column with none."""
    values_df = unpivot_columns(df, columns, "double").filter(all_finite("value"))
    counts_df = count_by(values_df, ["column_name", "value"], "n")
    all_columns_df = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value double, n bigint",
    )
    return summarize_counts(
        counts_df.union(all_columns_df), ["column_name"], "value", "n"
    )


def compare_distributions(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both tables' count and mean, and their ``distance``, for each numeric column with finite values.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two empirical CDFs.
    It ranges from 0 for identical distributions to 1 for no overlap, and is null if either table has no values.
    """
    value_dfs = [
        unpivot_columns(df, columns, "double").filter(all_finite("value"))
        for df in (old_df, new_df)
    ]
    combined_df = (
        value_dfs[0]
        .withColumn("side", F.lit("old"))
        .union(value_dfs[1].withColumn("side", F.lit("new")))
    )
    count_cols = {"old": "n_old", "new": "n_new"}
    count_exprs = (
        F.count_if(F.col("side") == side).alias(n) for side, n in count_cols.items()
    )
    counts = checkpoint_and_measure(
        combined_df.groupBy("column_name", "value").agg(*count_exprs)
    )
    old_cdf, new_cdf = (
        F.try_divide(F.col(f"{n}_before") + F.col(n), f"{n}_total")
        for n in count_cols.values()
    )
    return (
        add_running_totals(counts, ["column_name"], "value", list(count_cols.values()))
        .groupBy("column_name")
        .agg(
            *(F.sum(n).alias(n) for n in count_cols.values()),
            *(
                F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n)).alias(
                    f"mean_{s}"
                )
                for s, n in count_cols.items()
            ),
            F.max(F.abs(old_cdf - new_cdf)).alias("distance"),
        )
    )
