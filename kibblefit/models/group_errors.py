"""Compute the RMSE of per-group linear models without losing precision on near-perfect fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.functions.expressions import quoted
from kibblefit.models.linear import LinearModel
from kibblefit.models.moments import Moments
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure

FITS_SCHEMA = "fits array<struct<intercept: double, coefficients: array<double>, rmse: double, is_resolved: boolean>>"


def evaluate_fits(models: Sequence[LinearModel], moments: Moments) -> list[tuple]:
    """Return each model with its RMSE computed from ``moments``, as a value matching :data:`FITS_SCHEMA`."""
    return [
        (
            m.intercept,
            m.coefficients,
            m.quality(moments).rmse,
            m.is_resolved_by(moments),
        )
        for m in models
    ]


def with_exact_errors(
    groups_df: DataFrame,
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add an ``errors`` column to ``groups_df`` with the RMSE of each fit on its group's rows in ``df``.

    ``groups_df`` contains ``key`` and the :data:`FITS_SCHEMA` column. ``columns`` lists the features, then the label.
    ``df`` is scanned only if some RMSE could not be computed accurately from the moments, and only the affected
    groups' fits are joined to it.
    """
    is_unresolved = F.exists("fits", lambda fit: ~fit["is_resolved"])
    sized_groups = checkpoint_and_measure(groups_df, n_open=F.count_if(is_unresolved))
    if not sized_groups.figures["n_open"]:
        return sized_groups.rows.withColumn("errors", F.col("fits.rmse"))
    unresolved_fits = sized_groups.bounding(
        sized_groups.rows.filter(is_unresolved).select(key, "fits")
    )
    joined_df = lookup_join(
        df, unresolved_fits, [key], spread_by=spread_by, match_nulls=True
    )
    terms = (
        f"fit.coefficients[{i}] * {quoted(name)}" for i, name in enumerate(columns[:-1])
    )
    residual = F.expr(
        f"{quoted(columns[-1])} - ({' + '.join(['fit.intercept', *terms])})"
    )
    errors_df = (
        joined_df.select("*", F.posexplode("fits").alias("place", "fit"))
        .groupBy(F.col(key).alias("_group"), "place")
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
        .groupBy("_group")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "rmse")))["rmse"].alias(
                "errors"
            )
        )
    )
    resolved_df = sized_groups.rows.join(
        errors_df, F.col(key).eqNullSafe(F.col("_group")), "left"
    ).drop("_group")
    return resolved_df.withColumn("errors", F.coalesce("errors", "fits.rmse"))
