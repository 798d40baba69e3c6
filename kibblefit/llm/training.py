"""Gradient descent for the small models of this package, which are fitted on samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def adam(
    initial: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    n_steps: int,
    lr: float,
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero over the second half of training."""
    parameters = {name: value.copy() for name, value in initial.items()}
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in initial.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / n_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(parameters).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient * gradient - second_moment[name])
            parameters[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the first axis."""
    weights = scores - scores.max(axis=0)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=0)
    return weights
