"""Linear regression with Huber loss, which limits the influence of label outliers.

The objective matches MLlib's ``LinearRegression(loss="huber")`` (Owen, 2007). It cannot be computed from
moments, so every iteration scans the data. To minimise the number of scans, each one also computes second
derivatives for a Newton step and evaluates all regularisation parameters at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from kibblefit.functions.expressions import quoted
from kibblefit.models.linear import RANK_TOLERANCE, LinearModel, fit_linear
from kibblefit.models.moments import Moments
from kibblefit.operators.blocks import aggregate_blocks, choose_merge_task_count
from kibblefit.operators.layout import cached

# The loss is linear instead of quadratic for residuals beyond this many sigmas.
THRESHOLD = 1.35

_CONVERGENCE_TOLERANCE = 1e-9
_MIN_STEP_SIZE = 1e-3
# Lower bounds on sigma, relative to the label's standard deviation. A perfect fit would drive sigma to zero.
_MIN_INITIAL_SIGMA = 1e-7
_MIN_SIGMA = 1e-12


@dataclass(frozen=True)
class HuberFit:
    model: LinearModel
    sigma: float
    objective: float


def fit_huber(
    df: DataFrame, moments: Moments, reg_params: Sequence[float], max_iter: int = 1000
) -> dict[float, list[HuberFit]]:
    """Minimise ``mean(sigma + sigma * H(residual / sigma)) / 2 + reg_param * sum(w^2) / 2`` for each ``reg_param``.

    ``w`` are the coefficients times their features' sample standard deviations, and ``moments`` must be computed
    from ``df``. Return the fit history for each ``reg_param``, where element ``i`` is the fit after ``i``
    iterations, up to convergence or ``max_iter``. Empty input gives an empty result.
    """
    if not moments.n:
        return {}
    space = _ParameterSpace.of(moments)
    optimizers = [
        _HuberOptimizer(space, reg_param) for reg_param in dict.fromkeys(reg_params)
    ]
    with cached(df.select(*map(quoted, moments.columns))) as train_df:
        while active := [
            optimizer
            for optimizer in optimizers
            if optimizer.proposals and len(optimizer.path) <= max_iter
        ]:
            points = [point for optimizer in active for point in optimizer.proposals]
            merge_tasks = choose_merge_task_count(
                moments.n, sum(2 * len(point) ** 2 for point in points)
            )
            sums = aggregate_blocks(
                train_df,
                partial(space.loss_and_derivatives, points),
                merge_tasks=merge_tasks,
            )
            evaluations = iter(sums.reshape(len(points), -1) / moments.n)
            for optimizer in active:
                optimizer.advance([next(evaluations) for _ in optimizer.proposals])
    return {optimizer.reg_param: optimizer.path for optimizer in optimizers}


@dataclass(frozen=True)
class _ParameterSpace:
    """The optimisation space. A point holds the intercept and weights on standardised features, then sigma."""

    moments: Moments
    varying: np.ndarray
    scale: np.ndarray
    label_scale: float

    @classmethod
    def of(cls, moments: Moments) -> _ParameterSpace:
        varying = np.flatnonzero(moments.spread[:-1])
        bessel_correction = math.sqrt(moments.n / max(moments.n - 1, 1))
        return cls(
            moments,
            varying,
            moments.spread[varying] * bessel_correction,
            float(moments.spread[-1]) or 1.0,
        )

    def first_point(self, reg_param: float) -> np.ndarray:
        """Return the initial point: a ridge fit with a sigma-scaled penalty, which is optimal without outliers."""
        sigma = self.label_scale
        for _ in range(20):
            ridge = fit_linear(self.moments, reg_param * sigma * self.label_scale)
            sigma = max(
                ridge.quality(self.moments).rmse, _MIN_INITIAL_SIGMA * self.label_scale
            )
        return np.concatenate(
            [[0.0], np.take(ridge.coefficients, self.varying) * self.scale, [sigma]]
        )

    def model(self, point: np.ndarray) -> LinearModel:
        coefficients = np.zeros(len(self.moments.features))
        coefficients[self.varying] = point[1:-1] / self.scale
        intercept = (
            self.moments.mean[-1] + point[0] - coefficients @ self.moments.mean[:-1]
        )
        return LinearModel(
            self.moments.features, coefficients.tolist(), float(intercept)
        )

    def loss_and_derivatives(
        self, points: Sequence[np.ndarray], block: np.ndarray
    ) -> np.ndarray:
        """Return the loss, gradient, Hessian and Hessian upper bound at each point, summed over the block."""
        centred = block - self.moments.mean
        design = np.vstack(
            [np.ones(len(block)), (centred[:, self.varying] / self.scale).T]
        )
        sums = []
        for point in points:
            sigma = point[-1]
            z = (centred[:, -1] - point[:-1] @ design) / sigma
            clipped = np.clip(z, -THRESHOLD, THRESHOLD)
            inliers = np.vstack([design, z]) * (z == clipped)
            reweighted = design * np.sqrt(THRESHOLD / np.maximum(np.abs(z), THRESHOLD))
            sums += [
                [sigma * (len(z) + clipped @ (2 * z - clipped)) / 2],
                np.append(-design @ clipped, (len(z) - clipped @ clipped) / 2),
                (inliers @ inliers.T / sigma).ravel(),
                (reweighted @ reweighted.T / sigma).ravel(),
            ]
        return np.concatenate(sums)


class _HuberOptimizer:
    """Optimiser for one ``reg_param``. Each iteration tries two steps from the best point and keeps the better one.

    The Newton step is fast near the optimum but may overshoot; the iteratively reweighted least-squares (IRLS)
    step is slow but stable.
    """

    def __init__(self, space: _ParameterSpace, reg_param: float):
        self.reg_param = reg_param
        self.path: list[HuberFit] = []
        self._space = space
        self._penalty = np.concatenate(
            [[0.0], np.full(len(space.varying), reg_param), [0.0]]
        )
        self._point = space.first_point(reg_param)
        self._steps = [np.zeros_like(self._point)]
        self._stride = 1.0

    @property
    def proposals(self) -> list[np.ndarray]:
        """The candidate points to evaluate next; empty once optimisation has finished."""
        return [
            self._point + self._stride * step
            for step in self._steps
            if self._stride >= _MIN_STEP_SIZE
        ]

    def advance(self, evaluations: Sequence[np.ndarray]) -> None:
        points = self.proposals
        objectives = [
            evaluation[0] + self._penalty @ point**2 / 2
            for point, evaluation in zip(points, evaluations, strict=True)
        ]
        best = int(np.argmin(objectives))
        if self.path and not objectives[best] < self.path[-1].objective:
            self.path.append(self.path[-1])
            self._stride /= 4
            return
        self._point, self._stride = points[best], 1.0
        self.path.append(
            HuberFit(
                self._space.model(self._point),
                float(self._point[-1]),
                float(objectives[best]),
            )
        )
        self._steps = self._steps_from(evaluations[best])

    def _steps_from(self, evaluation: np.ndarray) -> list[np.ndarray]:
        """Return the steps from the current point whose predicted improvement exceeds the convergence tolerance."""
        size = len(self._point)
        sigma = self._point[-1]
        penalty = np.diag(self._penalty)
        gradient, hessian, hessian_bound = np.split(
            evaluation[1:], [size, size + size * size]
        )
        gradient = gradient + self._penalty * self._point
        newton_step = _descent_direction(
            hessian.reshape(size, size) + penalty, gradient
        )
        irls_step = np.append(
            _descent_direction(
                hessian_bound.reshape(size - 1, size - 1) + penalty[:-1, :-1],
                gradient[:-1],
            ),
            sigma * (math.sqrt(max(1 - 2 * gradient[-1], 0.0)) - 1),
        )
        max_sigma_decrease = max(
            sigma - max(sigma / 10, _MIN_SIGMA * self._space.label_scale), 0.0
        )
        if -newton_step[-1] > max_sigma_decrease:
            newton_step *= max_sigma_decrease / -newton_step[-1]
        irls_step[-1] = max(irls_step[-1], -max_sigma_decrease)
        return [
            step
            for step in (newton_step, irls_step)
            if -gradient @ step > _CONVERGENCE_TOLERANCE * self.path[-1].objective
        ]


def _descent_direction(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    return -np.linalg.pinv(hessian, RANK_TOLERANCE, hermitian=True) @ gradient
