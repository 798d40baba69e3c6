"""Top-N and frequent-key operators that avoid a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibblefit.operators.blocks import MAX_TASKS
from kibblefit.operators.joins import count_by
from kibblefit.operators.sizing import checkpoint_and_measure


def first_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``key``, which must be unique and non-null.

    The cutoff is computed from the key column alone. The resulting filter is pushed down to the scan, which
    skips the other columns of any row group with no matching rows.
    """
    lowest_keys = df.select(key).orderBy(key).take(n)
    return (
        df.filter(F.col(key) <= F.lit(lowest_keys[-1][0] if lowest_keys else None))
        .orderBy(key)
        .limit(n)
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``place``. Each task emits only its local top ``n``."""
    if not by:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def find_frequent_keys(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return ``key``, ``n_rows`` and ``n_keyed`` for keys in at least ``min_support`` of the rows with a non-null key.

    The first pass keeps ``2 / min_support`` counters per task, which guarantees no false negatives. The second
    pass computes exact counts for those candidates only, so the long tail of rare keys is never shuffled.
    """
    keys_df = df.select(key).filter(F.col(key).isNotNull())
    sketch_df = keys_df.coalesce(MAX_TASKS).freqItems([key], min_support / 2)
    candidates_df = sketch_df.select(
        F.explode(sketch_df.columns[0]).alias("_candidate")
    )
    joined_df = keys_df.join(
        F.broadcast(candidates_df), F.col(key) == F.col("_candidate"), "left"
    )
    counts = checkpoint_and_measure(
        count_by(joined_df, ["_candidate"], "n_rows"), n_keyed=F.sum("n_rows")
    )
    n_keyed = F.lit(counts.figures["n_keyed"]).cast("bigint")
    return counts.rows.filter(
        F.col("_candidate").isNotNull() & (F.col("n_rows") / n_keyed >= min_support)
    ).select(F.col("_candidate").alias(key), "n_rows", n_keyed.alias("n_keyed"))
