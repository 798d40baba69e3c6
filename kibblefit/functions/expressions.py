"""General-purpose column expression helpers.

Expressions over many columns are built as SQL strings. This takes one JVM call instead of one per
operator; those calls would otherwise dominate planning time for a wide model.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array of any length, which the optimizer folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null."""
    predicates = (
        f"{column} IS NOT NULL AND abs(double({column})) < double('inf')"
        for column in map(quoted, columns)
    )
    return F.expr(" AND ".join(predicates) or "true")


def non_finite_reason(columns: Sequence[str]) -> Column:
    """Return a message listing the columns that are null, NaN or infinite, or null if there are none."""
    invalid_columns = F.concat_ws(
        ", ", *(F.when(~all_finite(name), name) for name in columns)
    )
    return F.when(
        ~all_finite(*columns), F.concat(F.lit("no finite number for "), invalid_columns)
    )


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble the columns into an ``array<double>``, in the given order."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def linear_combination(
    columns: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Return ``intercept`` plus the weighted sum of the columns, in double precision."""
    terms = [
        f"double('{float(weight)!r}') * {quoted(name)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return F.expr(" + ".join([f"double('{float(intercept)!r}')", *terms]))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(part * 100.0, total)


def count_at_most(sorted_values: Sequence, value: Column, value_type: str) -> Column:
    """Count the ``sorted_values`` less than or equal to ``value`` using binary search. Returns 0 for null."""
    values = literal_array(sorted_values, value_type)
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(
        literal_array(strides, "int"),
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(values, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )
