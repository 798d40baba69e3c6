"""Strict numeric parsing of CSV cells.

The rules are stricter than a cast, which also accepts padded cells, ``1d`` or ``0x1p3``. Running a regex on
every cell costs as much as parsing the line, so the functions accept ``numeric_flag``: the name of a column
computed by :func:`has_only_numeric_chars`. Where that flag is true, a cast alone is strict enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibblefit.functions.expressions import quoted

# Ordered from narrowest to widest: each type accepts every cell that the previous ones do.
CELL_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)


def has_only_numeric_chars(columns: Sequence[str]) -> Column:
    """Return true where all the columns contain only digits, signs and decimal points."""
    return F.concat_ws("", *map(quoted, columns)).rlike(r"\A[0-9.+-]*+\z")


def try_cast_cell(name: str, cell_type: str, numeric_flag: str = "false") -> Column:
    """Cast a string column to one of :data:`CELL_TYPES`, returning null for values invalid for that type."""
    cell = quoted(name)
    if cell_type == "string":
        return F.col(cell)
    pattern = _DECIMAL_PATTERN if cell_type == "double" else _INTEGER_PATTERN
    return F.expr(
        f"CASE WHEN {numeric_flag} OR {cell} RLIKE r'{pattern}' THEN try_cast({cell} AS {cell_type}) END"
    )


def narrowest_type_index(name: str, numeric_flag: str = "false") -> Column:
    """Return the index in :data:`CELL_TYPES` of the narrowest type that fits the cell, or null for a null cell."""
    cell = quoted(name)
    bigint_expr = (
        f"CASE WHEN NOT contains({cell}, '.') THEN try_cast({cell} AS bigint) END"
    )
    return F.expr(f"""CASE WHEN {cell} IS NULL THEN NULL
                 WHEN {cell} >= 'A' THEN if({cell} = 'NaN', 2, 3)
                 WHEN NOT ({numeric_flag} OR {cell} RLIKE r'{_DECIMAL_PATTERN}') THEN 3
                 WHEN {bigint_expr} >= {-(2**31)} AND {bigint_expr} < {2**31} THEN 0
                 WHEN {bigint_expr} IS NOT NULL THEN 1
                 WHEN try_cast({cell} AS double) IS NOT NULL THEN 2
                 ELSE 3 END""")


def is_digits(name: str, max_digits: int) -> Column:
    """Return whether the cell consists of one to ``max_digits`` ASCII digits, or null for a null cell."""
    return F.col(quoted(name)).rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def cell_count(line: Column) -> Column:
    """Count the cells in a CSV line, ignoring commas inside double quotes."""
    unquoted_text = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return F.size(F.split(unquoted_text, ","))
