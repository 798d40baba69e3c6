"""A small feed-forward classifier for encoded categorical features: ReLU layers, softmax output, cross-entropy.

It is trained on weighted cases, one per distinct combination of inputs and class. The gradient over the cases
equals the gradient over the original rows, so the source table is scanned once regardless of the number of
training passes. MLlib's perceptron does not support sample weights and would scan every row in every pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.domain import DEFAULT_SEED
from kibblefit.models.descent import (
    PassResult,
    iter_levenberg_marquardt_passes,
    iter_rprop_passes,
    run_until_converged,
)
from kibblefit.operators.blocks import (
    aggregate_blocks,
    choose_merge_task_count,
    matrix_to_list_array,
)
from kibblefit.operators.layout import cached, repartition_deterministically
from kibblefit.sources import storage

# Up to this many parameters, computing the Fisher matrix costs less than the passes it saves.
_FEW_PARAMETERS = 600
# Keeps probabilities above zero so that the loss stays finite.
_MIN_EXPONENT = -700.0
# The constants of the SplitMix64 generator.
_SPLITMIX = (
    (0x9E3779B97F4A7C15, 30),
    (0xBF58476D1CE4E5B9, 27),
    (0x94D049BB133111EB, 31),
)


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. ``one_hot`` enables one-hot encoding; otherwise codes are used as numeric inputs.

    Training stops early once the relative improvement in the best loss over ``patience`` passes is at most
    ``tolerance``. ``one_hot_decay`` is the weight decay for one-hot networks, relative to the loss summed over
    all rows. It prevents overfitting to rare categories however long training runs.
    """

    hidden: tuple[int, ...] = (10, 8)
    one_hot: bool = False
    max_passes: int = 1000
    tolerance: float = 1e-4
    patience: int = 20
    one_hot_decay: float = 80.0
    seed: int = DEFAULT_SEED

    def widths(self, sizes: Sequence[int], n_classes: int) -> tuple[int, ...]:
        """Return the input, hidden and output layer widths for inputs with cardinalities ``sizes``."""
        return (sum(sizes) if self.one_hot else len(sizes), *self.hidden, n_classes)

    def n_parameters(self, sizes: Sequence[int], n_classes: int) -> int:
        return sum(
            (n_in + 1) * n_out
            for n_in, n_out in pairwise(self.widths(sizes, n_classes))
        )

    def run(self, passes: Iterator[PassResult]) -> tuple[Any, list[float]]:
        return run_until_converged(
            passes, self.max_passes, self.tolerance, self.patience
        )


@dataclass(frozen=True)
class Network:
    """A trained network. Each layer is a matrix with one row per input, a final bias row, and one column per unit.

    ``sizes`` are the input cardinalities, ``n_rows`` is the number of training rows, and ``losses``
    holds the mean training loss before the first pass and after each pass.
    """

    layers: list[np.ndarray]
    sizes: list[int]
    one_hot: bool
    n_rows: int
    losses: list[float]

    @classmethod
    def from_document(cls, document: dict) -> Network:
        return cls(
            **{**document, "layers": [np.array(layer) for layer in document["layers"]]}
        )

    def to_document(self) -> dict:
        return {**vars(self), "layers": [layer.tolist() for layer in self.layers]}

    def score(
        self, rows: DataFrame, code_cols: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``probabilities``. A null code is one-hot encoded as all zeros; with numeric inputs it yields null."""
        all_non_null = F.expr(
            " AND ".join(f"{code_col} IS NOT NULL" for code_col in code_cols)
        )
        return rows.withColumn(
            "probabilities",
            F.when(all_non_null | F.lit(self.one_hot), self.probabilities(code_cols)),
        )

    def probabilities(self, code_cols: Sequence[str]) -> Column:
        """Return class probabilities for the encoded input columns. A null code adds nothing to the first layer."""

        @F.arrow_udf("array<double>")
        def class_probabilities(*columns: pa.Array) -> pa.Array:
            fill_value = -1 if self.one_hot else 0
            return matrix_to_list_array(
                self._forward(
                    [column.fill_null(fill_value).to_numpy() for column in columns]
                ).T
            )

        return class_probabilities(*code_cols)

    def _forward(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        """Return a probability matrix with one row per class and one column per input row.

        Sums are accumulated term by term because the rounding of a matrix product depends on a row's position
        in the batch, and identical inputs must give identical results.
        """
        first_layer, *later_layers = self.layers
        if self.one_hot:
            weights = np.split(first_layer[:-1], np.cumsum(self.sizes)[:-1])
            terms = (
                embedding[code].T * (code >= 0)
                for embedding, code in zip(weights, codes, strict=True)
            )
        else:
            terms = map(np.outer, first_layer[:-1], codes)
        scores = sum(terms, first_layer[-1][:, None])
        for layer in later_layers:
            scores = sum(
                map(np.outer, layer[:-1], np.maximum(scores, 0)), layer[-1][:, None]
            )
        exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_EXPONENT))
        return exp_scores / sum(exp_scores)


def train_network(
    cases: DataFrame,
    n_cases: int,
    sizes: Sequence[int],
    n_classes: int,
    settings: NetworkSettings,
) -> Network | None:
    """Train on at most ``n_cases`` rows of input codes, class code and weight. Return None for empty input.

    ``sizes`` are the input cardinalities. Each pass is one Spark job that computes the full-batch gradient.
    """
    n_parameters = settings.n_parameters(sizes, n_classes)
    with_curvature = not settings.one_hot and n_parameters <= _FEW_PARAMETERS
    merge_tasks = choose_merge_task_count(
        n_cases, n_parameters**2 // 2 if with_curvature else n_parameters
    )

    storage.ensure_checkpoint_dir(cases.sparkSession)
    # Checkpoint to truncate the lineage: each pass has a short plan, and losing an executor only rereads its cases.
    with cached(
        repartition_deterministically(cases, cases.columns[:-1], n_cases).checkpoint()
    ) as train_df:
        totals = aggregate_blocks(
            train_df, partial(class_and_code_totals, n_classes), merge_tasks=merge_tasks
        )
        if totals is None:
            return None
        architecture = NetworkArchitecture.for_totals(totals, sizes, settings)
        class_counts = totals[:n_classes]
        n_rows = class_counts.sum()

        def evaluate(parameters: np.ndarray) -> np.ndarray:
            summarise = partial(
                architecture.loss_and_gradient,
                parameters,
                with_curvature=with_curvature,
            )
            return (
                aggregate_blocks(train_df, summarise, merge_tasks=merge_tasks) / n_rows
            )

        initial_params = architecture.untrained(class_counts, settings.seed)
        decay = architecture.decay(settings.one_hot * settings.one_hot_decay / n_rows)
        passes = (
            iter_levenberg_marquardt_passes(evaluate, initial_params)
            if with_curvature
            else iter_rprop_passes(evaluate, initial_params, decay)
        )
        parameters, losses = settings.run(passes)
    return Network(
        architecture.on_plain_codes(parameters),
        list(sizes),
        settings.one_hot,
        int(n_rows),
        losses,
    )


def class_and_code_totals(n_classes: int, block: np.ndarray) -> np.ndarray:
    """Return a block's weighted class counts, then the weighted sums and sums of squares of each input's codes."""
    codes, weight = block[:, :-2], block[:, -1]
    return np.concatenate(
        [
            np.bincount(block[:, -2].astype(int), weight, n_classes),
            weight @ codes,
            weight @ codes**2,
        ]
    )


def init_indicator_weights(
    indicators: np.ndarray, n_indicators: int, n_units: int, seed: int
) -> np.ndarray:
    """Initialise first-layer weights by hashing their indices, so any task can generate any subset of them."""
    bits = (indicators[:, None] * n_units + np.arange(n_units)).astype(
        np.uint64
    ) + np.uint64((seed << 40) % 2**64)
    for factor, shift in _SPLITMIX:
        bits *= np.uint64(factor)
        bits ^= bits >> np.uint64(shift)
    return (bits / 2.0**63 - 1) * math.sqrt(6 / n_indicators)


class BackwardResult(NamedTuple):
    """A block's summed loss, plus each layer's inputs and the loss gradients with respect to its pre-activations."""

    loss: float
    inputs: list[np.ndarray]
    errors: list[np.ndarray]


@dataclass(frozen=True)
class NetworkArchitecture:
    """Maps a flat parameter vector to network layers. ``first_indicator`` is None for numeric inputs."""

    widths: tuple[int, ...]
    first_indicator: np.ndarray | None
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def for_totals(
        cls, totals: np.ndarray, sizes: Sequence[int], settings: NetworkSettings
    ) -> NetworkArchitecture:
        """Build the architecture from the output of :func:`class_and_code_totals`."""
        class_counts, code_sums, square_sums = np.split(
            totals, [-2 * len(sizes), -len(sizes)]
        )
        mean = code_sums / class_counts.sum()
        std = np.sqrt(np.maximum(square_sums / class_counts.sum() - mean**2, 0.25))
        indicator_offsets = np.cumsum([0, *sizes[:-1]]) if settings.one_hot else None
        return cls(
            settings.widths(sizes, len(class_counts)), indicator_offsets, mean, std
        )

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum(
            [(n_in + 1) * n_out for n_in, n_out in pairwise(self.widths)]
        )
        chunks = np.split(parameters, end_offsets[:-1])
        return [
            chunk.reshape(-1, n_out)
            for chunk, n_out in zip(chunks, self.widths[1:], strict=True)
        ]

    def untrained(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return He-initialised parameters, biased so that ReLUs start active and outputs near the class priors."""
        rng, ((n_inputs, n_units), *later_shapes) = np.random.default_rng(
            seed
        ), pairwise(self.widths)
        layers = [
            init_indicator_weights(np.arange(n_inputs + 1), n_inputs, n_units, seed)
        ]
        layers += [
            rng.normal(0, math.sqrt(2 / n_in), (n_in + 1, n_out))
            for n_in, n_out in later_shapes
        ]
        for layer in layers:
            layer[-1] = 0.5
        layers[-1] *= 0.3
        layers[-1][-1] = np.log((class_counts + 1) / (class_counts + 1).sum())
        return np.concatenate([layer.ravel() for layer in layers])

    def decay(self, rate: float) -> np.ndarray:
        """Return the weight decay per parameter: ``rate`` for weights and 0 for biases."""
        return np.concatenate(
            [
                np.repeat([rate, 0.0], [n_in * n_out, n_out])
                for n_in, n_out in pairwise(self.widths)
            ]
        )

    def backpropagate(
        self, parameters: np.ndarray, block: np.ndarray
    ) -> BackwardResult:
        """Compute and backpropagate a block's cross-entropy. One-hot inputs are returned as indicator indices."""
        codes = block[:, :-2]
        target_idx = (np.arange(len(block)), block[:, -2].astype(int))
        weight = block[:, -1]
        first_layer, *later_layers = self.layers(parameters)
        if self.first_indicator is None:
            inputs = [(codes - self.centre) / self.spread]
            scores = inputs[0] @ first_layer[:-1] + first_layer[-1]
        else:
            inputs = [codes.astype(int) + self.first_indicator]
            scores = first_layer[inputs[0].T].sum(axis=0) + first_layer[-1]
        for layer in later_layers:
            inputs.append(np.maximum(scores, 0))
            scores = inputs[-1] @ layer[:-1] + layer[-1]
        scores -= scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores)
        exp_sum = exp_scores.sum(axis=1)
        errors = [exp_scores * (weight / exp_sum)[:, None]]
        errors[0][target_idx] -= weight
        for layer, activation in zip(reversed(later_layers), reversed(inputs)):
            errors.insert(0, errors[0] @ layer[:-1].T * (activation > 0))
        return BackwardResult(
            weight @ (np.log(exp_sum) - scores[target_idx]), inputs, errors
        )

    def loss_and_gradient(
        self, parameters: np.ndarray, block: np.ndarray, with_curvature: bool = False
    ) -> np.ndarray:
        """Return the summed cross-entropy of a block of cases, followed by its gradient.

        ``with_curvature`` (numeric inputs only) appends the upper triangle of the empirical Fisher matrix.
        """
        loss, inputs, errors = self.backpropagate(parameters, block)
        parts = [[loss]]
        for layer_idx, (layer_input, error) in enumerate(
            zip(inputs, errors, strict=True)
        ):
            if layer_idx or self.first_indicator is None:
                weight_grads = layer_input.T @ error
            else:
                unit_grads = [
                    np.bincount(
                        layer_input.ravel(),
                        np.repeat(unit_error, layer_input.shape[1]),
                        self.widths[0],
                    )
                    for unit_error in error.T
                ]
                weight_grads = np.column_stack(unit_grads)
            parts += [weight_grads.ravel(), error.sum(axis=0)]
        return np.concatenate(
            [
                *parts,
                (
                    _compute_fisher_triangle(inputs, errors, block[:, -1])
                    if with_curvature
                    else []
                ),
            ]
        )

    def on_plain_codes(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return the layers, with the standardisation of numeric inputs folded into the first layer."""
        layers = self.layers(parameters.copy())
        if self.first_indicator is None:
            layers[0][:-1] /= self.spread[:, None]
            layers[0][-1] -= self.centre @ layers[0][:-1]
        return layers


def _compute_fisher_triangle(
    inputs: list[np.ndarray], errors: list[np.ndarray], weight: np.ndarray
) -> np.ndarray:
    """Return the upper triangle of the summed outer products of the per-row gradients.

    Single precision is sufficient because the result is only used to choose the step.
    """
    gradients = []
    for layer_input, error in zip(inputs, errors, strict=True):
        with_bias = (
            np.vstack([layer_input.T, np.ones(len(layer_input))]) / np.sqrt(weight)
        ).astype(np.float32, order="C")
        gradients.append(
            (with_bias[:, None] * error.T.astype(np.float32, order="C")).reshape(
                -1, len(layer_input)
            )
        )
    case_grads = np.vstack(gradients)
    return (case_grads @ case_grads.T)[np.triu_indices(len(case_grads))]
