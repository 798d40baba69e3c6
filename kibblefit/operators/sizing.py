"""Size measurement for intermediate results, so that plans are chosen from actual sizes rather than estimates."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DateType, NumericType

from kibblefit.functions.expressions import quoted
from kibblefit.operators.layout import cached
from kibblefit.session import get_broadcast_threshold
from kibblefit.sources import storage

_FIELD_BYTES = 8
_HASHED_BYTES_PER_TASK = 64 * 1024**2
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and byte size, plus any aggregates collected while measuring."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def fits_hash_join(self) -> bool:
        """Whether each partition of a shuffle hash join fits in task memory. Assumes unique join keys."""
        n_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.n_bytes <= n_partitions * _HASHED_BYTES_PER_TASK

    def bounding(self, rows: DataFrame) -> SizedFrame:
        """Propagate size bounds to ``rows``, derived by dropping rows or columns or adding fixed-width columns."""
        n_added = len(set(rows.columns) - set(self.rows.columns))
        if _variable_width_columns(rows):
            return SizedFrame(
                rows, self.n_rows, self.n_bytes + n_added * _FIELD_BYTES * self.n_rows
            )
        return SizedFrame(rows, self.n_rows, _fixed_bytes(rows) * self.n_rows)


def checkpoint_and_measure(rows: DataFrame, **figures: Column) -> SizedFrame:
    """Materialise ``rows`` to a reliable checkpoint, collecting its size and any aggregates in the same pass."""
    storage.ensure_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    agg_exprs = (expr.alias(name) for name, expr in figures.items())
    checkpointed_df = rows.observe(
        observation, *_size_aggregates(rows), *agg_exprs
    ).checkpoint()
    metrics = dict(observation.get)
    return SizedFrame(
        checkpointed_df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics
    )


@contextmanager
def measured_in_cache(rows: DataFrame, **figures: Column) -> Iterator[SizedFrame]:
    """Cache and measure ``rows`` for the duration of a ``with`` block.

    Unlike :func:`checkpoint_and_measure`, this leaves no files behind, so it suits jobs that run indefinitely.
    """
    with cached(rows):
        n_rows, n_bytes, *metric_values = rows.agg(
            *_size_aggregates(rows), *figures.values()
        ).first()
        yield SizedFrame(
            rows, n_rows, n_bytes, dict(zip(figures, metric_values, strict=True))
        )


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression for the byte size of each row in Spark's row format."""
    lengths = (
        _variable_bytes(quoted(name), rows.schema[name].dataType)
        for name in _variable_width_columns(rows)
    )
    return F.expr(
        " + ".join(
            [
                str(_fixed_bytes(rows)),
                *(f"coalesce({length}, 0L)" for length in lengths),
            ]
        )
    )


def _variable_bytes(column: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return f"{_FIELD_BYTES}L * (array_size({column}) + 2)"
    return f"octet_length(string({column}))"


def _size_aggregates(rows: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        F.coalesce(F.sum(row_bytes(rows)), F.lit(0)).alias("_bytes"),
    ]


def _fixed_bytes(rows: DataFrame) -> int:
    return _FIELD_BYTES * (len(rows.columns) + 1)


def _variable_width_columns(rows: DataFrame) -> list[str]:
    return [
        column.name
        for column in rows.schema
        if not isinstance(column.dataType, _FIXED_WIDTH_TYPES)
    ]
