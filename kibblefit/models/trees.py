"""Regression trees, boosted trees and random forests, trained by MLlib."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PredictionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import DEFAULT_SEED
from kibblefit.functions.expressions import all_finite
from kibblefit.operators.layout import cached, repartition_deterministically
from kibblefit.sources import storage

DECISION_TREE = "decision_tree"
BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"

# Estimator class and parameters for each model kind. All values are MLlib's regression defaults.
_COMMON_PARAMS = {"maxDepth": 5, "maxBins": 32}
_ESTIMATORS = {
    DECISION_TREE: (DecisionTreeRegressor, {}),
    BOOSTED_TREES: (
        GBTRegressor,
        {"maxIter": 20, "stepSize": 0.1, "lossType": "squared"},
    ),
    RANDOM_FOREST: (
        RandomForestRegressor,
        {"numTrees": 20, "featureSubsetStrategy": "onethird"},
    ),
}

_FEATURES_COL = "_feature_vector"


@dataclass(frozen=True)
class TrainingSet:
    """Cached feature vectors and labels, reusable across tree models."""

    vectors: DataFrame
    n_rows: int
    features: tuple[str, ...]
    label: str


@dataclass(frozen=True)
class TreeModel:
    """A trained tree or ensemble. ``model`` is None if the training set was empty."""

    features: tuple[str, ...]
    model: PredictionModel | None

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null for rows with a null or non-finite feature."""
        if self.model is None:
            return rows.withColumn(output_col, F.lit(None).cast("double"))
        predictions_df = self.model.transform(
            _assemble_features(rows, self.features),
            {self.model.predictionCol: output_col},
        )
        return predictions_df.withColumn(
            output_col, F.when(all_finite(*self.features), F.col(output_col))
        ).drop(_FEATURES_COL)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the error reduction over all splits."""
        if self.model is None:
            return {}
        return dict(
            zip(
                self.features,
                self.model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )


@contextmanager
def training_set(
    rows: DataFrame, features: Sequence[str], label: str, key: str
) -> Iterator[TrainingSet]:
    """Yield a cached training set. Features and label must be finite, and ``key`` must uniquely identify rows."""
    # With a checkpoint directory set, boosting truncates its growing lineage every ten trees.
    storage.ensure_checkpoint_dir(rows.sparkSession)
    n_rows = rows.count()
    partitioned_df = repartition_deterministically(
        rows.select(key, *features, label), [key], n_rows
    )
    with cached(
        _assemble_features(partitioned_df, features).select(_FEATURES_COL, label)
    ) as vectors_df:
        yield TrainingSet(vectors_df, n_rows, tuple(features), label)


def fit_trees(
    training: TrainingSet, kind: str, seed: int = DEFAULT_SEED, **settings: object
) -> TreeModel:
    """Train a tree model of the given ``kind``, passing ``settings`` to the MLlib estimator."""
    if not training.n_rows:
        return TreeModel(training.features, None)
    estimator_cls, defaults = _ESTIMATORS[kind]
    params = {**_COMMON_PARAMS, **defaults, **settings}
    model = estimator_cls(
        featuresCol=_FEATURES_COL, labelCol=training.label, seed=seed, **params
    ).fit(training.vectors)
    return TreeModel(training.features, model)


def compute_staged_rmse(
    boosted_model: TreeModel, rows: DataFrame | TrainingSet
) -> list[float]:
    """Compute the RMSE after each boosting iteration in one pass. ``rows`` must be complete and labelled."""
    vectors_df = (
        rows.vectors
        if isinstance(rows, TrainingSet)
        else _assemble_features(rows, boosted_model.features)
    )
    return [
        math.sqrt(mse)
        for mse in boosted_model.model.evaluateEachIteration(vectors_df, "squared")
    ]


def save_tree(spark: SparkSession, tree: TreeModel, path: str) -> list[tuple]:
    """Save a single tree to a new ``path`` and return its nodes as (index, feature, threshold, row count, mean label).

    The root is node 1. Node ``i`` sends rows at or below its threshold to ``2i`` and the others to ``2i + 1``.
    """
    if tree.model is None:
        return []
    tree.model.save(path)
    nodes_by_id = {
        node.id: node for node in spark.read.parquet(f"{path}/data").collect()
    }

    def traverse(node_id: int, heap_index: int) -> Iterator[tuple]:
        node = nodes_by_id[node_id]
        if node.leftChild < 0:
            yield heap_index, None, None, node.rawCount, node.prediction
            return
        feature = tree.features[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        yield heap_index, feature, threshold, node.rawCount, node.prediction
        yield from traverse(node.leftChild, 2 * heap_index)
        yield from traverse(node.rightChild, 2 * heap_index + 1)

    return sorted(traverse(0, 1))


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(features), outputCol=_FEATURES_COL, handleInvalid="keep"
    ).transform(rows)
