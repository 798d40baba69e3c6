"""Least-squares models, fitted and evaluated from :class:`~kibblefit.models.moments.Moments`.

The objective, parameters and results match MLlib's ``LinearRegression``. Unlike in MLlib, additional
fits need no additional pass over the data, and collinear features are solved exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.functions.expressions import linear_combination, quoted
from kibblefit.models.moments import Moments
from kibblefit.operators.frames import create_local_df
from kibblefit.sources import storage

INTERCEPT = "intercept"

# Eigenvalues of the correlation matrix below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 1e-12
# RMSE computed from moments is unreliable below this fraction of the standard deviation of the label or any term.
_NEAR_PERFECT_FIT_THRESHOLD = 1e-3


class RegressionMetrics(NamedTuple):
    n_rows: int
    rmse: float | None
    r2: float | None


@dataclass(frozen=True)
class LinearModel:
    """Coefficients on the original feature scale. A model fitted on empty input has none and predicts null."""

    features: tuple[str, ...]
    coefficients: list[float] | None = None
    intercept: float | None = None

    def to_document(self) -> dict:
        return asdict(self)

    @property
    def is_fitted(self) -> bool:
        return self.coefficients is not None

    def terms(self) -> list[tuple[str, float]]:
        """Return ``(feature, coefficient)`` pairs, followed by the intercept."""
        if not self.is_fitted:
            return []
        return [
            *zip(self.features, self.coefficients, strict=True),
            (INTERCEPT, self.intercept),
        ]

    def prediction(self) -> Column:
        if not self.is_fitted:
            return F.lit(None).cast("double")
        return linear_combination(self.features, self.coefficients, self.intercept)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return df.withColumn(output_col, self.prediction())

    def predict_one(self, values: Sequence[float]) -> float | None:
        """Return the prediction for a single row of values, given in feature order."""
        return (
            self.intercept + float(np.dot(self.coefficients, values))
            if self.is_fitted
            else None
        )

    def quality(self, moments: Moments) -> RegressionMetrics:
        """Compute RMSE and r2 from ``moments``, which need not come from the training data."""
        if not self.is_fitted or not moments.n:
            return RegressionMetrics(moments.n, None, None)
        subset = moments.only(self.features)
        term_stds = self._term_spreads(subset)
        scale = float(np.abs(term_stds).max()) or 1.0
        residual_std = scale * math.sqrt(
            max(term_stds / scale @ _correlations(subset) @ (term_stds / scale), 0.0)
        )
        rmse = math.hypot(
            residual_std,
            subset.mean[-1]
            - np.dot(self.coefficients, subset.mean[:-1])
            - self.intercept,
        )
        return _metrics_from_rmse(subset, rmse)

    def is_resolved_by(self, moments: Moments) -> bool:
        """Return whether :meth:`quality` can be computed from ``moments`` without catastrophic cancellation."""
        if not self.is_fitted or not moments.n:
            return True
        scale = np.abs(self._term_spreads(moments.only(self.features))).max()
        return bool(self.quality(moments).rmse >= _NEAR_PERFECT_FIT_THRESHOLD * scale)

    def _term_spreads(self, moments: Moments) -> np.ndarray:
        """Return the signed standard deviation of each term of the residual: features first, then the label."""
        return np.append(np.negative(self.coefficients), 1.0) * moments.spread


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write the model to a new JSON file at ``path``."""
    storage.write_json_atomically(spark, path, model.to_document())


def load_model(spark: SparkSession, path: str) -> LinearModel:
    document = storage.read_json(spark, path)
    return LinearModel(
        tuple(document["features"]), document["coefficients"], document["intercept"]
    )


def fit_linear(
    moments: Moments,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = 10_000,
) -> LinearModel:
    """Fit a linear model with an unpenalised intercept by minimising::

        mean(residual^2) / 2 + reg_param * (elastic_net * sum|w| + (1 - elastic_net) * sum(w^2) / (2 * sd(label)))

    ``w`` are the coefficients times their features' standard deviations. Constant features get 0, and if the
    solution is not unique, the minimum-norm ``w`` is used. An L1 penalty requires coordinate descent, for at
    most ``max_iter`` iterations; otherwise the solution is closed-form.
    """
    if reg_param < 0 or not 0 <= elastic_net <= 1:
        raise ValueError(
            f"need reg_param >= 0 and 0 <= elastic_net <= 1, not {reg_param} and {elastic_net}"
        )
    if not moments.n:
        return LinearModel(moments.features)
    coefficients = np.zeros(len(moments.features))
    varying, correlation, label_cov = _standardise_moments(moments)
    label_std = moments.spread[-1]
    if label_std and len(varying):
        hessian = correlation + np.eye(len(varying)) * (
            reg_param * (1 - elastic_net) / label_std
        )
        if reg_param * elastic_net:
            weights = _coordinate_descent(
                hessian, label_cov, reg_param * elastic_net, max_iter
            )
        else:
            weights = (
                np.linalg.pinv(hessian, RANK_TOLERANCE, hermitian=True) @ label_cov
            )
        coefficients[varying] = weights / moments.spread[varying]
    intercept = moments.mean[-1] - coefficients @ moments.mean[:-1]
    return LinearModel(moments.features, coefficients.tolist(), float(intercept))


def evaluate_models(
    models: Sequence[LinearModel], df: DataFrame, moments: Moments
) -> list[RegressionMetrics]:
    """Compute each model's regression metrics on ``df`` from its precomputed ``moments``.

    The error of a near-perfect fit is lost in the floating-point error of the moments, for example when
    the label was derived from the features. Only then is ``df`` scanned, once for all such models.
    """
    metrics = [model.quality(moments) for model in models]
    imprecise_indices = [
        i for i, model in enumerate(models) if not model.is_resolved_by(moments)
    ]
    if imprecise_indices:
        label = F.col(quoted(moments.columns[-1]))
        scale = float(moments.units[-1])
        scaled_mses = df.agg(
            *(
                F.avg(((label - models[i].prediction()) / scale) ** 2)
                for i in imprecise_indices
            )
        ).first()
        for i, scaled_mse in zip(imprecise_indices, scaled_mses, strict=True):
            metrics[i] = _metrics_from_rmse(moments, math.sqrt(scaled_mse) * scale)
    return metrics


def penalised_loss(
    model: LinearModel, moments: Moments, reg_param: float, elastic_net: float
) -> float:
    """Evaluate the :func:`fit_linear` objective for a model fitted on ``moments``."""
    weights = moments.spread[:-1] * model.coefficients
    label_std = moments.spread[-1]
    l2_penalty = weights @ weights / (2 * label_std) if label_std else 0.0
    penalty = elastic_net * np.abs(weights).sum() + (1 - elastic_net) * l2_penalty
    return float(model.quality(moments).rmse ** 2 / 2 + reg_param * penalty)


def build_coefficient_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return the unpenalised fit as rows of ``term``, ``coefficient`` and ``n_train``; empty for empty input."""
    terms = [(*term, moments.n) for term in fit_linear(moments).terms()]
    return create_local_df(
        spark, terms, "term string, coefficient double, n_train bigint"
    )


def has_collinear_features(moments: Moments) -> bool:
    """Return whether any non-constant feature is a linear function of the others, making the fit non-unique."""
    varying, correlation, _ = _standardise_moments(moments)
    eigenvalues = np.linalg.eigvalsh(correlation)
    return bool(len(varying) and eigenvalues[0] <= RANK_TOLERANCE * eigenvalues[-1])


def glm_summary(
    df: DataFrame, moments: Moments
) -> list[tuple[str, float, float, float | None, float]]:
    """Return the term, coefficient, standard error, t value and dispersion for a Gaussian GLM with identity link.

    ``moments`` must be computed from ``df``. The list is empty if the fit is not unique or has no residual
    degrees of freedom.
    """
    residual_dof = moments.n - len(moments.columns)
    varying, correlation, _ = _standardise_moments(moments)
    if (
        residual_dof <= 0
        or len(varying) < len(moments.features)
        or has_collinear_features(moments)
    ):
        return []
    model = fit_linear(moments)
    (metrics,) = evaluate_models([model], df, moments)
    residual_std = metrics.rmse * math.sqrt(moments.n / residual_dof)
    dispersion = residual_std * residual_std
    feature_stds = moments.spread[:-1]
    inv_corr = np.linalg.inv(correlation)
    scaled_means = moments.mean[:-1] / feature_stds
    std_error_factors = np.append(
        np.sqrt(np.diag(inv_corr)) / feature_stds,
        math.sqrt(1 + scaled_means @ inv_corr @ scaled_means),
    )
    std_errors = residual_std / math.sqrt(moments.n) * std_error_factors
    return [
        (term, value, std_error, value / std_error if std_error else None, dispersion)
        for (term, value), std_error in zip(
            model.terms(), std_errors.tolist(), strict=True
        )
    ]


def _standardise_moments(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, correlation matrix and label covariances of the standardised non-constant features."""
    non_finite_columns = [
        name
        for name, std in zip(moments.columns, moments.spread, strict=True)
        if not np.isfinite(std)
    ]
    if non_finite_columns:
        raise ValueError(
            f"some values of {', '.join(non_finite_columns)} are not finite"
        )
    varying = np.flatnonzero(moments.spread[:-1])
    correlations = _correlations(moments)
    return (
        varying,
        correlations[np.ix_(varying, varying)],
        correlations[varying, -1] * moments.spread[-1],
    )


def _correlations(moments: Moments) -> np.ndarray:
    """Return the correlation matrix of all columns, with 0 for constant columns."""
    norms = np.sqrt(np.diag(moments.scatter))
    norms[norms == 0] = 1
    return moments.scatter / np.outer(norms, norms)


def _metrics_from_rmse(moments: Moments, rmse: float) -> RegressionMetrics:
    label_std = float(moments.spread[-1])
    return RegressionMetrics(
        moments.n,
        rmse,
        1.0 - (rmse / label_std) * (rmse / label_std) if label_std else None,
    )


def _coordinate_descent(
    hessian: np.ndarray, label_cov: np.ndarray, l1: float, max_iter: int
) -> np.ndarray:
    """Minimise ``w'Hw / 2 - label_cov'w + l1 * sum|w|`` (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(label_cov))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for j, row in enumerate(hessian):
            residual_cov = label_cov[j] - row @ weights + row[j] * weights[j]
            weights[j] = (
                math.copysign(abs(residual_cov) - l1, residual_cov) / row[j]
                if abs(residual_cov) > l1
                else 0.0
            )
        if (
            np.abs(weights - prev_weights).max()
            <= _CONVERGENCE_TOLERANCE * np.abs(weights).max()
        ):
            break
    return weights
