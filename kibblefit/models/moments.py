"""Sufficient statistics for least-squares models, computed in a single pass.

Moments are mergeable, so one scan covers every penalty, feature subset, fold or group. They can also be used
to evaluate any linear model without rescanning the data, and can be updated incrementally from new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.functions.expressions import quoted
from kibblefit.operators.blocks import (
    aggregate_blocks,
    aggregate_groups,
    finalize_groups,
    merge_states,
    choose_merge_task_count,
)
from kibblefit.operators.sizing import checkpoint_and_measure

_PART_COLUMN = "_part"
# Values up to this power of two can be squared and summed over any table without overflow.
_SAFE_EXPONENT = 400


@dataclass(frozen=True)
class Moments:
    """Count, means, minima, maxima and centred cross products of ``columns``: the features, then the label.

    ``scatter`` is computed on columns divided by :attr:`units`, so finite values cannot overflow it.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_block(cls, columns: Sequence[str], block: np.ndarray) -> Moments:
        low = block.min(axis=0, initial=np.inf)
        high = block.max(axis=0, initial=-np.inf)
        scales = _scale_factors(low, high)
        centred = block / scales
        # Use a constant column's exact value as its mean so that its standard deviation is exactly zero.
        mean = np.where(
            low == high, low / scales, centred.sum(axis=0) / max(len(block), 1)
        )
        centred -= mean
        return cls(
            tuple(columns), len(block), mean * scales, low, high, centred.T @ centred
        )

    @classmethod
    def unpack(cls, columns: Sequence[str], packed: Sequence[float]) -> Moments:
        matrix = np.reshape(packed[1:], (-1, len(columns)))
        return cls(
            tuple(columns), int(packed[0]), matrix[0], matrix[1], matrix[2], matrix[3:]
        )

    def pack(self) -> np.ndarray:
        return np.concatenate(
            [[self.n], self.mean, self.low, self.high, self.scatter.ravel()]
        )

    @classmethod
    def from_document(cls, document: dict) -> Moments:
        return cls.unpack(document["columns"], document["numbers"])

    def to_document(self) -> dict:
        return {"columns": self.columns, "numbers": self.pack().tolist()}

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        scales = _scale_factors(low, high)
        delta = other.mean / scales - self.mean / scales
        scatter = sum(
            part.scatter * np.outer(part.units / scales, part.units / scales)
            for part in (self, other)
        )
        scatter += np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.columns,
            n,
            (self.mean / scales + delta * (other.n / n)) * scales,
            low,
            high,
            scatter,
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.columns[:-1]

    @property
    def spread(self) -> np.ndarray:
        """Population standard deviation of every column."""
        return np.sqrt(np.diag(self.scatter) / max(self.n, 1)) * self.units

    @property
    def units(self) -> np.ndarray:
        """Scale factor of every column: 1, or a power of two if its values are too large to square safely."""
        return _scale_factors(self.low, self.high)

    def only(self, features: Sequence[str]) -> Moments:
        """Return the moments restricted to ``features`` and the label."""
        columns = (*features, self.columns[-1])
        idx = [self.columns.index(name) for name in columns]
        return Moments(
            columns,
            self.n,
            self.mean[idx],
            self.low[idx],
            self.high[idx],
            self.scatter[np.ix_(idx, idx)],
        )


@dataclass(frozen=True)
class _PartMomentsAggregator:
    """Aggregates moments for a fixed number of parts into one vector. A block's last column is the part index."""

    columns: tuple[str, ...]
    n_parts: int

    def summarise(self, block: np.ndarray) -> np.ndarray:
        values, part_ids = block[:, :-1], block[:, -1]
        blocks = (
            [values]
            if self.n_parts == 1
            else [values[part_ids == i] for i in range(self.n_parts)]
        )
        return np.concatenate(
            [Moments.of_block(self.columns, part_block).pack() for part_block in blocks]
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                (a + b).pack()
                for a, b in zip(self.unpack(left), self.unpack(right), strict=True)
            ]
        )

    def unpack(self, state: np.ndarray | None) -> list[Moments]:
        if state is None:
            state = self.summarise(np.empty((0, len(self.columns) + 1)))
        return [
            Moments.unpack(self.columns, packed)
            for packed in state.reshape(self.n_parts, -1)
        ]


@dataclass(frozen=True)
class GroupMoments:
    """Moments per group, kept on the executors because the number of groups is unbounded."""

    _states: DataFrame
    _parts: _PartMomentsAggregator

    def stored(self) -> GroupMoments:
        """Return an eagerly checkpointed copy for reuse."""
        return replace(self, _states=checkpoint_and_measure(self._states).rows)

    def total(self) -> list[Moments]:
        """Merge the moments across all groups, returning one result per input table."""
        return self._parts.unpack(merge_states(self._states, self._parts.merge))

    def to_rows(
        self, build_row: Callable[..., Sequence | None], schema: str
    ) -> DataFrame:
        """Map each group to ``build_row(key, *moments)``, with one moments argument per table. Skip None results."""
        aggregator = self._parts

        def finalize_group(key: Any, state: np.ndarray) -> Sequence | None:
            return build_row(key, *aggregator.unpack(state))

        return finalize_groups(self._states, finalize_group, schema)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``. The label must come last, and all values must be finite."""
    return compute_moments_by_part(df, columns, F.lit(0), 1)[0]


def compute_moments_by_part(
    df: DataFrame, columns: Sequence[str], part_id: Column, n_parts: int
) -> list[Moments]:
    """Compute moments per ``part_id`` (a zero-based index or a boolean) in one scan, without a shuffle."""
    aggregator = _PartMomentsAggregator(tuple(columns), n_parts)
    indexed_df = df.select(*map(quoted, columns), part_id.cast("int"))
    merge_tasks = choose_merge_task_count(
        None, n_parts * len(columns) * (len(columns) + 3)
    )
    return aggregator.unpack(
        aggregate_blocks(
            indexed_df, aggregator.summarise, aggregator.merge, merge_tasks
        )
    )


def compute_moments_by_table(
    dfs: Sequence[DataFrame], columns: Sequence[str]
) -> list[Moments]:
    """Compute the moments of each table in a single Spark job."""
    return compute_moments_by_part(
        _union_with_table_index(dfs, columns), columns, F.col(_PART_COLUMN), len(dfs)
    )


def compute_moments_by_group(
    dfs: Sequence[DataFrame], key: str, columns: Sequence[str]
) -> GroupMoments:
    """Compute the moments of each table grouped by ``key``, including null keys."""
    aggregator = _PartMomentsAggregator(tuple(columns), len(dfs))
    return GroupMoments(
        aggregate_groups(
            _union_with_table_index(dfs, [key, *columns]),
            aggregator.summarise,
            aggregator.merge,
        ),
        aggregator,
    )


def _scale_factors(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.ldexp(
        1.0,
        np.maximum(
            np.frexp(np.maximum(np.maximum(-low, high), 0))[1] - _SAFE_EXPONENT, 0
        ),
    )


def _union_with_table_index(
    dfs: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    indexed_dfs = (
        df.selectExpr(*map(quoted, columns), f"{i} AS {_PART_COLUMN}")
        for i, df in enumerate(dfs)
    )
    return reduce(DataFrame.union, indexed_dfs)
