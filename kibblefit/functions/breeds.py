"""Expressions for identifying purebred dogs and computing per-breed metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibblefit.domain import REPORTED_BREEDS
from kibblefit.functions.expressions import percent

BREED_COLUMNS = ("rasse1", "rasse1_mischling", "rasse2", "rasse2_mischling")


def pure_breed() -> Column:
    """Return the dog's breed if exactly one is listed and it has no mixed-breed flag, otherwise null."""
    return F.expr("""CASE WHEN rasse2 IS NULL AND rasse1_mischling IS NULL THEN rasse1
                WHEN rasse1 IS NULL AND rasse2_mischling IS NULL THEN rasse2 END""")


def purebred_counts(breeds: Mapping[str, str] = REPORTED_BREEDS) -> list[Column]:
    """Return one ``n_<short name>`` aggregate per breed, so all breeds are counted in a single pass."""
    return [
        F.count_if(pure_breed() == breed).alias(f"n_{short_name}")
        for short_name, breed in breeds.items()
    ]


def purebred_percentages(
    total: Column, breeds: Mapping[str, str] = REPORTED_BREEDS
) -> list[Column]:
    """Return each :func:`purebred_counts` column followed by ``<short name>_pct``, its percentage of ``total``."""
    columns = []
    for short_name in breeds:
        count = F.col(f"n_{short_name}")
        columns += [count, percent(count, total).alias(f"{short_name}_pct")]
    return columns
