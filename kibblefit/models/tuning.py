"""Hyperparameter search for linear regression.

All squared-error models are solved from one set of moments and all Huber models share the same passes over
the data, so the cost on the cluster does not grow with the size of the grid.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kibblefit.models.huber import fit_huber
from kibblefit.models.linear import (
    LinearModel,
    fit_linear,
    has_collinear_features,
    evaluate_models,
)
from kibblefit.models.moments import Moments, compute_moments_by_table
from kibblefit.sources import storage


class Hyperparameters(NamedTuple):
    max_iter: int
    loss: str
    reg_param: float
    elastic_net: float


class Trial(NamedTuple):
    """The result for one hyperparameter combination: a fitted model, or an unfitted one and the failure reason."""

    setting: Hyperparameters
    model: LinearModel
    failure: str | None = None


def build_param_grid(
    max_iters: Sequence[int],
    losses: Sequence[str],
    reg_params: Sequence[float],
    elastic_nets: Sequence[float],
) -> list[Hyperparameters]:
    """Return the Cartesian product of the values, with the last argument varying fastest."""
    return list(
        itertools.starmap(
            Hyperparameters,
            itertools.product(max_iters, losses, reg_params, elastic_nets),
        )
    )


def run_trials(
    param_grid: Sequence[Hyperparameters], train_df: DataFrame, train_moments: Moments
) -> list[Trial]:
    """Run one trial per combination using ``train_df`` and its moments. An infeasible one fails only its own trial."""
    failures = {
        params: _get_infeasibility_reason(params, train_moments)
        for params in param_grid
    }
    huber_grid = [
        params
        for params in param_grid
        if params.loss == "huber" and not failures[params]
    ]
    huber_max_iter = max((params.max_iter for params in huber_grid), default=0)
    huber_iterates = fit_huber(
        train_df,
        train_moments,
        [params.reg_param for params in huber_grid],
        huber_max_iter,
    )

    def run_trial(params: Hyperparameters) -> Trial:
        if failures[params]:
            return Trial(params, LinearModel(train_moments.features), failures[params])
        if params.loss == "huber":
            return Trial(
                params,
                huber_iterates[params.reg_param][: params.max_iter + 1][-1].model,
            )
        return Trial(
            params,
            fit_linear(
                train_moments, params.reg_param, params.elastic_net, params.max_iter
            ),
        )

    return [run_trial(params) for params in param_grid]


def argmin_with_tolerance(
    errors: Sequence[float | None], tolerance: float = 0.0
) -> int | None:
    """Return the index of the first error within ``tolerance`` of the minimum, or None if no error is known."""
    known_errors = {
        index: error for index, error in enumerate(errors) if error is not None
    }
    min_error = min(known_errors.values(), default=None)
    return next(
        (
            index
            for index, error in known_errors.items()
            if error <= min_error + tolerance
        ),
        None,
    )


def fit_ridge_candidates(
    train_moments: Moments, reg_params: Sequence[float]
) -> dict[float, LinearModel]:
    """Fit a ridge model per penalty in ascending order, skipping a zero penalty if its solution is not unique."""
    is_underdetermined = train_moments.spread[-1] > 0 and has_collinear_features(
        train_moments
    )
    return {
        reg_param: fit_linear(train_moments, reg_param)
        for reg_param in sorted(reg_params)
        if reg_param or not is_underdetermined
    }


def run_resumable_search(
    spark: SparkSession,
    folder: str,
    penalties: Sequence[tuple[float, float]],
    sides: Callable[[], Sequence[DataFrame]],
    columns: Sequence[str],
) -> Iterator[dict]:
    """Yield the errors of each ``(reg_param, elastic_net)``, storing every result in ``folder`` as it is found.

    ``sides`` returns the training and the hold-out rows. Their moments over ``columns`` are stored too: a search
    that is started again on the same folder refits no setting, and reads the data again only for the error of
    a nearly perfect fit.
    """

    def compute_split_moments() -> list[dict]:
        return [
            moments.to_document()
            for moments in compute_moments_by_table(sides(), columns)
        ]

    split_moments = [
        *map(
            Moments.from_document,
            storage.read_or_create_json(
                spark, f"{folder}/moments.json", compute_split_moments
            ),
        )
    ]

    def compute_rmse(model: LinearModel, split_index: int) -> float | None:
        if model.is_resolved_by(split_moments[split_index]):
            return model.quality(split_moments[split_index]).rmse
        return evaluate_models(
            [model], sides()[split_index], split_moments[split_index]
        )[0].rmse

    def fit_and_evaluate(reg_param: float, elastic_net: float) -> dict:
        model = fit_linear(split_moments[0], reg_param, elastic_net)
        return {
            "reg_param": reg_param,
            "elastic_net": elastic_net,
            "train_rmse": compute_rmse(model, 0),
            "holdout_rmse": compute_rmse(model, 1),
            "model": model.to_document(),
        }

    for reg_param, elastic_net in penalties:
        path = f"{folder}/results/reg_param-{float(reg_param)}-elastic_net-{float(elastic_net)}.json"
        yield storage.read_or_create_json(
            spark, path, partial(fit_and_evaluate, reg_param, elastic_net)
        )


def _get_infeasibility_reason(
    params: Hyperparameters, train_moments: Moments
) -> str | None:
    """Return the reason a model cannot be fitted with ``params``, or None if it can."""
    if params.loss not in ("squaredError", "huber"):
        return f"unknown loss {params.loss!r}"
    if params.max_iter < 0 or params.reg_param < 0 or not 0 <= params.elastic_net <= 1:
        return "max_iter and reg_param must not be negative, and elastic_net must lie between 0 and 1"
    if params.loss == "huber" and params.elastic_net:
        return "Huber loss takes only the L2 penalty, so elastic_net must be 0"
    return None if train_moments.n else "there are no training rows"
