"""Expressions over class score arrays, which hold one logit or one probability per class.

The maximum score is subtracted before exponentiation to prevent overflow on large scores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_score_array(scores: Column) -> Column:
    """Return true for a non-empty array of finite values. The result is never null."""
    all_finite = F.forall(
        scores, lambda score: score.isNotNull() & (F.abs(score) < float("inf"))
    )
    return scores.isNotNull() & (F.size(scores) > 0) & all_finite


def softmax(scores: Column) -> Column:
    """Convert scores to probabilities, preserving their order."""
    return _evaluate_once(
        _shifted_exponentials(scores),
        lambda exps: _evaluate_once(
            _total(exps), lambda total: F.transform(exps, lambda x: x / total)
        ),
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_probability(scores: Column) -> Column:
    """Return the softmax probability of the highest score."""
    return 1.0 / _total(_shifted_exponentials(scores))


def cross_entropy(scores: Column, class_code: Column) -> Column:
    """Return the negative log softmax probability of ``class_code``; finite even if the probability underflows."""
    return (F.array_max(scores) - F.get(scores, class_code)) + F.log(
        _total(_shifted_exponentials(scores))
    )


def class_code_mse(probabilities: Column, class_code: Column) -> Column:
    """Return the mean of (``class_code`` - probability) squared over all classes.

    This reproduces an MSE metric that is given class codes as targets. It says little about
    classifier quality and is kept for comparison with metrics logged that way.
    """
    squared_errors = F.transform(
        probabilities, lambda prob: (class_code - prob) * (class_code - prob)
    )
    return _total(squared_errors) / F.size(probabilities)


def _shifted_exponentials(scores: Column) -> Column:
    return _evaluate_once(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda x: F.exp(x - max_score)),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``; inlined in a lambda, it would run per element."""
    return F.transform(F.array(value), func)[0]
