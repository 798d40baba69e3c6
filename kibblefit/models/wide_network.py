"""A network with one-hot inputs whose first layer is too large to broadcast and is stored as a DataFrame.

The weight table has one row per input category. Each pass joins it to the training examples, aggregates the
gradients by key and updates the table instead of a parameter vector. Only the small later layers (the head) are
sent to the tasks. The computation and the result match :func:`~kibblefit.models.network.train_network`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.models.descent import (
    INITIAL_STEP,
    GROWTH,
    SHRINKAGE,
    STEP_BOUNDS,
    PassResult,
    Rprop,
)
from kibblefit.models.network import (
    Network,
    NetworkSettings,
    NetworkArchitecture,
    class_and_code_totals,
    init_indicator_weights,
)
from kibblefit.operators.blocks import (
    aggregate_blocks,
    choose_merge_task_count,
    matrix_to_list_array,
)
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure


@dataclass(frozen=True)
class WideNetwork:
    """``first_layer`` stores ``weights`` per ``indicator``; their sum over a row's indicators is the ``head`` input."""

    first_layer: DataFrame
    head: Network

    @property
    def n_rows(self) -> int:
        return self.head.n_rows

    @property
    def losses(self) -> list[float]:
        return self.head.losses

    def score(
        self, df: DataFrame, code_cols: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``probabilities`` predicted from the encoded input columns. A null code activates no indicator."""
        n_units = self.head.layers[0].shape[1]
        sums_df = _with_first_layer_sums(
            df, code_cols, self.head.sizes, self.first_layer, n_units, spread_by
        )
        return sums_df.withColumn(
            "probabilities", self.head.probabilities(_unit_column_names(n_units))
        ).drop(*_unit_column_names(n_units))


def train_wide_network(
    cases: DataFrame,
    n_cases: int,
    sizes: Sequence[int],
    n_classes: int,
    settings: NetworkSettings,
) -> WideNetwork | None:
    """Train on at most ``n_cases`` rows of input codes, class code and sample weight. Return None for empty input."""
    cases, code_cols, n_units = (
        checkpoint_and_measure(cases).rows,
        cases.columns[:-2],
        settings.hidden[0],
    )
    totals = aggregate_blocks(cases, partial(class_and_code_totals, n_classes))
    if totals is None:
        return None
    n_rows = totals[:n_classes].sum()
    weight_decay = settings.one_hot_decay / n_rows
    architecture = NetworkArchitecture(
        (n_units, *settings.hidden, n_classes),
        None,
        np.zeros(n_units),
        np.ones(n_units),
    )

    def run_passes() -> Iterator[PassResult]:
        head_params = architecture.untrained(totals[:n_classes], settings.seed)
        weight_table = _init_weight_table(cases.sparkSession, sizes, settings)
        # The head's first weight matrix is an identity that passes the sums through, so it stays frozen.
        trainable_mask = np.ones(len(head_params))
        decay = architecture.decay(weight_decay)
        rprop = Rprop(len(head_params))
        (
            architecture.layers(head_params)[0][:-1],
            architecture.layers(trainable_mask)[0][:-1],
        ) = (np.eye(n_units), 0)
        while True:
            sums_df = checkpoint_and_measure(
                _with_first_layer_sums(
                    cases, code_cols, sizes, weight_table.rows, n_units, code_cols
                )
            ).rows
            block_cols = [*_unit_column_names(n_units), *cases.columns[-2:]]
            merge_tasks = choose_merge_task_count(n_cases, len(head_params))
            pass_totals = aggregate_blocks(
                sums_df.select(block_cols),
                partial(architecture.loss_and_gradient, head_params),
                np.add,
                merge_tasks,
            )
            loss = float(pass_totals[0] / n_rows)
            gradient = pass_totals[1:] / n_rows
            penalty = (
                (trainable_mask * decay) @ head_params**2
                + weight_decay * weight_table.figures["squares"]
            ) / 2
            yield PassResult((weight_table.rows, head_params), loss, loss + penalty)
            errors_df = sums_df.select(
                _indicator_indices(code_cols, sizes),
                _make_backprop_udf(architecture, head_params)(*block_cols).alias(
                    "errors"
                ),
            )
            weight_table = _apply_rprop_step(
                weight_table.rows,
                errors_df,
                n_units,
                float(n_rows),
                float(weight_decay),
            )
            head_params = head_params + trainable_mask * rprop.move(
                gradient + decay * head_params
            )

    (first_layer_df, trained_params), losses = settings.run(run_passes())
    trained_head = Network(
        architecture.layers(trained_params), list(sizes), False, int(n_rows), losses
    )
    return WideNetwork(first_layer_df.select("indicator", "weights"), trained_head)


def _unit_column_names(n_units: int) -> list[str]:
    return [f"_unit_{unit}" for unit in range(n_units)]


def _indicator_indices(code_cols: Sequence[str], sizes: Sequence[int]) -> Column:
    offsets = np.cumsum([0, *sizes[:-1]]).tolist()
    return F.array(
        *(
            F.col(code_col).cast("long") + offset
            for code_col, offset in zip(code_cols, offsets)
        )
    ).alias("indicators")


def _with_first_layer_sums(
    df: DataFrame,
    code_cols: Sequence[str],
    sizes: Sequence[int],
    weights_df: DataFrame,
    n_units: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add one column per first-layer unit, holding the sum of its weights over the row's indicators."""
    lookup_df = weights_df.selectExpr("indicator AS _indicator", "weights AS _weights")
    sums_df = df.withColumns(dict.fromkeys(_unit_column_names(n_units), F.lit(0.0)))
    for index in range(len(code_cols)):
        indicator = _indicator_indices(code_cols, sizes)[index].alias("_indicator")
        keyed_df = sums_df.select("*", indicator)
        counts_df = df.groupBy(indicator).count()
        joined_df = lookup_join(
            keyed_df,
            lookup_df,
            ["_indicator"],
            spread_by=spread_by,
            how="left",
            key_counts=counts_df,
        )
        sum_exprs = {
            name: F.expr(f"{name} + coalesce(_weights[{unit}], 0)")
            for unit, name in enumerate(_unit_column_names(n_units))
        }
        sums_df = joined_df.withColumns(sum_exprs).drop("_indicator", "_weights")
    return sums_df


def _make_backprop_udf(
    architecture: NetworkArchitecture, head_params: np.ndarray
) -> Callable[..., Column]:
    @F.arrow_udf("array<double>")
    def compute_first_layer_errors(*columns: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            architecture.backpropagate(head_params, np.column_stack(columns)).errors[0]
        )

    return compute_first_layer_errors


def _init_weight_table(
    spark: SparkSession, sizes: Sequence[int], settings: NetworkSettings
) -> SizedFrame:
    n_units, seed = settings.hidden[0], settings.seed

    @F.arrow_udf("array<double>")
    def init_weights(indicators: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            init_indicator_weights(indicators.to_numpy(), sum(sizes), n_units, seed)
        )

    columns = [
        F.col("id"),
        init_weights("id"),
        *(F.array_repeat(F.lit(value), n_units) for value in (INITIAL_STEP, 0.0)),
    ]
    return _checkpoint_weight_table(spark.range(sum(sizes)).select(columns))


def _apply_rprop_step(
    weights_df: DataFrame,
    errors_df: DataFrame,
    n_units: int,
    n_rows: float,
    weight_decay: float,
) -> SizedFrame:
    """Apply one :class:`~kibblefit.models.descent.Rprop` update to every weight in the table."""
    by_indicator = errors_df.select(
        F.explode("indicators").alias("indicator"), "errors"
    ).groupBy("indicator")
    gradients_df = by_indicator.agg(
        F.array(*(F.sum(F.col("errors")[unit]) for unit in range(n_units))).alias(
            "slopes"
        )
    )
    updates = []
    for unit in range(n_units):
        weight, step, direction, gradient = (
            F.col(name)[unit] for name in ("weights", "steps", "headings", "slopes")
        )
        gradient_sign = F.signum(
            F.coalesce(gradient, F.lit(0.0)) / n_rows + weight_decay * weight
        )
        step *= (
            F.when(gradient_sign * direction > 0, GROWTH)
            .when(gradient_sign * direction < 0, SHRINKAGE)
            .otherwise(1.0)
        )
        step = F.least(F.greatest(step, F.lit(STEP_BOUNDS[0])), F.lit(STEP_BOUNDS[1]))
        direction = F.when(gradient_sign * direction < 0, 0.0).otherwise(gradient_sign)
        updates.append((weight - direction * step, step, direction))
    return _checkpoint_weight_table(
        weights_df.join(gradients_df, "indicator", "left").select(
            "indicator", *(F.array(*exprs) for exprs in zip(*updates))
        )
    )


def _checkpoint_weight_table(weights_df: DataFrame) -> SizedFrame:
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
    )
    return checkpoint_and_measure(
        weights_df.toDF("indicator", "weights", "steps", "headings"),
        squares=F.sum(squared_norm),
    )
