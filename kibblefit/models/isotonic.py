"""Isotonic (non-decreasing) regression of a label on a single feature."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.functions.expressions import all_finite
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.session import (
    BROADCAST_BYTES,
    get_max_collect_bytes,
    get_sort_range_rows,
)

_INPUT_COLUMN = "_isotonic_input"


@dataclass(frozen=True)
class IsotonicCurve:
    """A fitted curve. ``points`` has one row per distinct ``feature`` value, with ``n_rows`` and ``mean_label``."""

    feature: str
    points: DataFrame
    model: IsotonicRegressionModel | None

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add linearly interpolated predictions, constant outside the fitted range.

        The prediction is null if the feature is null or non-finite, or if there is no model.
        """
        if self.model is None:
            return rows.withColumn(output_col, F.lit(None).cast("double"))
        input_df = rows.withColumn(
            _INPUT_COLUMN,
            F.when(all_finite(self.feature), F.col(self.feature).cast("double")),
        )
        return self.model.transform(
            input_df, {self.model.predictionCol: output_col}
        ).drop(_INPUT_COLUMN)


def fit_isotonic(rows: DataFrame, feature: str, label: str) -> IsotonicCurve:
    """Fit an isotonic regression on the rows where both the feature and the label are finite.

    MLlib would sort all rows and hold those with the same feature value in one task, so the input is
    pre-aggregated to one weighted point per value, which gives the same fit. MLlib's final merge runs in a single
    process, on the steps left after pooling each range partition. For high-cardinality features, those steps are
    measured first, and a ``ValueError`` is raised if they are too large to broadcast.
    """
    valid_df = rows.filter(all_finite(feature, label))
    points = checkpoint_and_measure(
        valid_df.groupBy(feature).agg(
            F.count("*").alias("n_rows"), F.avg(label).alias("mean_label")
        )
    )
    if not points.n_rows:
        return IsotonicCurve(feature, points.rows, None)
    weighted_df = points.rows.select(
        F.col(feature).cast("double"), F.col("n_rows").cast("double"), "mean_label"
    )
    weighted_df = weighted_df.toDF(_INPUT_COLUMN, "n_rows", "mean_label")
    max_bytes = get_max_collect_bytes(rows.sparkSession)
    if points.n_bytes > max_bytes:
        partitioned_df = weighted_df.repartitionByRange(
            -(-points.n_rows // get_sort_range_rows(rows.sparkSession)), _INPUT_COLUMN
        )
        steps = checkpoint_and_measure(
            partitioned_df.sortWithinPartitions(_INPUT_COLUMN).mapInArrow(
                _pool_adjacent_violators, weighted_df.schema
            )
        )
        if steps.n_bytes > max_bytes:
            raise ValueError(
                f"the steps of the curve take more than {BROADCAST_BYTES}; round {feature} first"
            )
        weighted_df = steps.rows
    estimator = IsotonicRegression(
        featuresCol=_INPUT_COLUMN, labelCol="mean_label", weightCol="n_rows"
    )
    return IsotonicCurve(feature, points.rows, estimator.fit(weighted_df))


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pool adjacent violators in sorted points. Emit each step as its two endpoints, with half the weight each."""
    steps: list[tuple[float, float, float, float]] = []
    for batch in batches:
        for value, weight, mean in zip(*batch.to_pydict().values(), strict=True):
            start = value
            while steps and steps[-1][-1] >= mean:
                start, _, prev_weight, prev_mean = steps.pop()
                weight += prev_weight
                mean += (prev_mean - mean) * prev_weight / weight
            steps.append((start, value, weight, mean))
    if steps:
        start, end, weight, mean = np.array(steps).T
        yield pa.record_batch(
            [np.append(start, end), np.tile(weight / 2, 2), np.tile(mean, 2)],
            batch.schema.names,
        )
