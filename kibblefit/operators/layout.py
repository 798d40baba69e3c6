"""Partitioning and caching helpers for parallelism, reproducible training and reuse between passes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

_MAX_DETERMINISTIC_PARTITIONS = 100_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(scan_df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan by a unique key if it would leave most cores idle. Larger inputs are not shuffled."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, key_col)
        if 2 * scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def choose_partition_count(n_rows: int) -> int:
    """Target 100,000 rows per partition, while still splitting small tables into up to eight partitions."""
    min_partitions = min(math.ceil(n_rows / 10_000), 8)
    target_partitions = math.ceil(n_rows / 100_000)
    return min(max(min_partitions, target_partitions, 1), _MAX_DETERMINISTIC_PARTITIONS)


def repartition_deterministically(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort ``rows`` so that the layout depends only on the keys and the row count.

    Training draws random numbers and accumulates sums per partition. A deterministic layout therefore
    gives the same model on any cluster, however the input is stored, and after any retry.
    """
    return rows.repartition(choose_partition_count(n_rows), *keys).sortWithinPartitions(
        *keys
    )
