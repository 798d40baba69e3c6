"""Full-batch optimisers that need few passes over the data, since each pass is a Spark job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np

# Rprop step size: initial value, bounds, and multipliers for when the gradient keeps or flips its sign.
INITIAL_STEP = 0.03
STEP_BOUNDS = (1e-6, 1.0)
GROWTH, SHRINKAGE = 1.2, 0.5

_FIRST_DAMPING, _DAMPING_BOUNDS = 0.1, (1e-9, 1e4)
_NEGLIGIBLE_LOSS = 1e-6


class PassResult(NamedTuple):
    """The current model, its mean loss, and the objective (loss plus any regularisation penalty)."""

    model: Any
    loss: float
    objective: float


class Rprop:
    """Resilient backpropagation (iRprop-; Igel and Hüsken, 2000), the full-batch form of RMSprop.

    Each parameter has its own step size, which grows while its gradient keeps the same sign and halves when the
    sign flips. It needs one pass per update and has no learning rate to tune.
    """

    def __init__(self, n_parameters: int):
        self._steps = np.full(n_parameters, INITIAL_STEP)
        self._heading = np.zeros(n_parameters)

    def move(self, gradient: np.ndarray) -> np.ndarray:
        sign_product = np.sign(gradient) * self._heading
        factors = np.select(
            [sign_product > 0, sign_product < 0], [GROWTH, SHRINKAGE], 1.0
        )
        self._steps = np.clip(self._steps * factors, *STEP_BOUNDS)
        self._heading = np.where(sign_product < 0, 0.0, np.sign(gradient))
        return -self._heading * self._steps


def iter_rprop_passes(
    evaluate_fn: Callable, parameters: np.ndarray, weight_decay: np.ndarray
) -> Iterator[PassResult]:
    """Yield :class:`Rprop` passes with weight decay. ``evaluate_fn`` returns the loss followed by its gradient."""
    rprop = Rprop(len(parameters))
    while True:
        stats = evaluate_fn(parameters)
        yield PassResult(
            parameters, float(stats[0]), stats[0] + weight_decay @ parameters**2 / 2
        )
        parameters = parameters + rprop.move(stats[1:] + weight_decay * parameters)


def iter_levenberg_marquardt_passes(
    evaluate_fn: Callable, parameters: np.ndarray
) -> Iterator[PassResult]:
    """Yield Levenberg-Marquardt passes. With few parameters, this needs a tenth as many passes as Rprop.

    ``evaluate_fn(parameters)`` returns the loss, its gradient and the upper triangle of the Fisher matrix. A step that
    does not reduce the loss is rejected and retried with more damping. Iteration stops once damping exceeds its limit.
    """
    n_parameters = len(parameters)
    damping = _FIRST_DAMPING
    stats = evaluate_fn(parameters)
    while damping <= _DAMPING_BOUNDS[1]:
        yield PassResult(parameters, float(stats[0]), stats[0])
        upper = np.zeros((n_parameters, n_parameters))
        upper[np.triu_indices(n_parameters)] = stats[n_parameters + 1 :]
        curvature = upper + np.triu(upper, 1).T + damping * np.eye(n_parameters)
        candidate = parameters - np.linalg.solve(curvature, stats[1 : n_parameters + 1])
        candidate_stats = evaluate_fn(candidate)
        if candidate_stats[0] < stats[0]:
            parameters = candidate
            stats = candidate_stats
            damping = max(damping / 2, _DAMPING_BOUNDS[0])
        else:
            damping *= 4


def run_until_converged(
    passes: Iterator[PassResult], max_passes: int, tolerance: float, patience: int
) -> tuple[Any, list]:
    """Run until convergence or ``max_passes``. Return the final model and loss history, including the initial loss."""
    losses, objectives = [], []
    for model, loss, objective in passes:
        losses.append(loss)
        objectives.append(objective)
        if len(losses) > max_passes or has_converged(objectives, tolerance, patience):
            break
    return model, losses


def has_converged(objectives: Sequence[float], tolerance: float, patience: int) -> bool:
    """Return whether the objective is negligible, or has plateaued after improving on its initial value.

    A plateau is a relative improvement of at most ``tolerance`` over the last ``patience`` passes.
    """
    best = min(objectives)
    if best <= _NEGLIGIBLE_LOSS:
        return True
    return (
        best < objectives[0]
        and min(objectives[:-patience], default=np.inf) - best <= tolerance * best
    )
