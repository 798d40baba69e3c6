"""Distributed running totals that avoid sorting a large input in a single task.

Used for sorted label encoding, exact quantiles and exact split search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kibblefit.functions.expressions import count_at_most
from kibblefit.operators.sizing import SizedFrame
from kibblefit.session import get_sort_range_rows

_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 10


def add_running_totals(
    table: SizedFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add running totals within each ``by`` group, ordered by ``order_col`` ascending with nulls last.

    Adds ``<sum_col>_before`` (the sum over preceding rows), ``<sum_col>_total`` (the group total) and
    ``previous_<order_col>`` (the preceding value). ``table`` must have one row per group and ``order_col`` value.

    Large inputs are range-partitioned. Each range starts with an offset row that aggregates all preceding
    ranges, so a window over each range gives the same result as a window over the whole group.
    """
    n_ranges = min(
        -(-table.n_rows // get_sort_range_rows(table.rows.sparkSession)), _MAX_RANGES
    )
    sort_order = F.col(order_col).asc_nulls_last()
    if n_ranges <= 1:
        df = table.rows.coalesce(1).withColumn("_range", F.spark_partition_id())
        window = Window.partitionBy(*by, "_range").orderBy(sort_order)
        totals = {
            f"{name}_total": F.sum(name).over(_unbounded_window(window))
            for name in sum_cols
        }
        return df.withColumns(
            {**_build_lookback_columns(window, order_col, sum_cols), **totals}
        ).drop("_range")

    df = table.rows.withColumn(
        "_range", _range_bucket_id(table, by, order_col, n_ranges)
    )
    window = Window.partitionBy(*by, "_range").orderBy(
        F.col("_opens").desc_nulls_last(), sort_order
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(cumulative_window)
        for name in sum_cols
    }
    return (
        df.unionByName(
            _compute_range_offsets(df, by, order_col, sum_cols),
            allowMissingColumns=True,
        )
        .withColumns({**_build_lookback_columns(window, order_col, sum_cols), **totals})
        .filter(F.col("_opens").isNull())
        .drop("_range", "_opens")
    )


def add_row_numbers(
    table: SizedFrame, by: Sequence[str], order_col: str, output_col: str
) -> SizedFrame:
    """Add consecutive zero-based row numbers per group, ordered by ``order_col`` ascending with nulls last."""
    with_ones = table.bounding(table.rows.withColumn("_one", F.lit(1)))
    numbered_df = add_running_totals(with_ones, by, order_col, ["_one"])
    return table.bounding(
        numbered_df.select(*table.rows.columns, F.col("_one_before").alias(output_col))
    )


def _range_bucket_id(
    table: SizedFrame, by: Sequence[str], order_col: str, n_ranges: int
) -> Column:
    """Return each row's range bucket ID. The sampled boundaries affect only load balancing, not correctness."""
    value = F.col(order_col)
    sample_fraction = min(n_ranges * _SAMPLES_PER_RANGE / table.n_rows, 1.0)
    sample_df = (
        table.rows.select(order_col)
        .filter(value.isNotNull())
        .sample(sample_fraction, seed=0)
    )
    boundaries = sorted(row[0] for row in sample_df.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    value_type = table.rows.schema[order_col].dataType.simpleString()
    return F.when(value.isNull(), len(boundaries)).otherwise(
        count_at_most(boundaries, value, value_type)
    )


def _compute_range_offsets(
    df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and range with the sums of preceding ranges (at most about _MAX_RANGES per group)."""
    ranges_df = df.groupBy(*by, "_range").agg(
        F.max(order_col).alias(order_col), *(F.sum(c).alias(c) for c in sum_cols)
    )
    window = Window.partitionBy(*by).orderBy("_range")
    return ranges_df.select(
        *by,
        "_range",
        F.lit(True).alias("_opens"),
        F.lag(order_col).over(window).alias(order_col),
        *(
            F.sum(name).over(_preceding_rows_window(window)).alias(name)
            for name in sum_cols
        ),
        *(
            F.sum(name).over(_unbounded_window(window)).alias(f"{name}_total")
            for name in sum_cols
        ),
    )


def _build_lookback_columns(
    window: WindowSpec, order_col: str, sum_cols: Sequence[str]
) -> dict[str, Column]:
    sums = {
        f"{name}_before": F.coalesce(
            F.sum(name).over(_preceding_rows_window(window)), F.lit(0)
        )
        for name in sum_cols
    }
    return {**sums, f"previous_{order_col}": F.lag(order_col).over(window)}


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
