"""Train six types of regressor concurrently on the same data and evaluate them in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.domain import DEFAULT_SEED
from kibblefit.functions.aggregates import r2, rmse
from kibblefit.models.isotonic import fit_isotonic
from kibblefit.models.linear import fit_linear
from kibblefit.models.moments import compute_moments
from kibblefit.models.trees import (
    BOOSTED_TREES,
    DECISION_TREE,
    RANDOM_FOREST,
    fit_trees,
    training_set,
)
from kibblefit.operators.concurrency import run_concurrently

REGRESSORS = (
    DECISION_TREE,
    BOOSTED_TREES,
    "gaussian_glm",
    "isotonic",
    "linear",
    RANDOM_FOREST,
)


class Regressor(Protocol):
    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame: ...


def fit_regressors(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    seed: int = DEFAULT_SEED,
) -> dict[str, Regressor]:
    """Train all :data:`REGRESSORS` on rows without missing values. Isotonic regression uses only the first feature.

    A Gaussian GLM with an identity link is equivalent to least squares, so it reuses the linear model.
    """
    with training_set(df, features, label, key) as training_data:
        tree_types = (BOOSTED_TREES, RANDOM_FOREST, DECISION_TREE)
        fit_fns = {
            tree_type: partial(fit_trees, training_data, tree_type, seed)
            for tree_type in tree_types
        }
        fit_fns["isotonic"] = partial(fit_isotonic, df, features[0], label)
        fit_fns["linear"] = lambda: fit_linear(compute_moments(df, [*features, label]))
        models = run_concurrently(df.sparkSession, fit_fns)
    models["gaussian_glm"] = models["linear"]
    return {name: models[name] for name in REGRESSORS}


def add_predictions(df: DataFrame, models: Mapping[str, Regressor]) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        df = model.predict(df, name)
    return df


def compare_predictions(
    df: DataFrame, model_names: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and ``r2`` of the ``model_names`` columns, grouped by ``by`` and ``regressor``."""
    return (
        df.unpivot([*by, label], list(model_names), "regressor", "prediction")
        .groupBy(*by, "regressor")
        .agg(
            F.count("*").alias("n_rows"),
            rmse(label, "prediction").alias("rmse"),
            r2(label, "prediction").alias("r2"),
        )
    )
