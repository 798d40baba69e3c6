"""Test numeric CSV parsing against a reference parser. Cells are synthetic, and most are intentionally malformed."""

import itertools
import re

import pytest

from kibblefit.functions.cells import (
    CELL_TYPES,
    narrowest_type_index,
    has_only_numeric_chars,
)
from kibblefit.sources.delimited import cast_cells
from tests.support.compare import assert_same_rows

SHORT_CELLS = [
    "".join(chars)
    for length in (1, 2, 3, 4)
    for chars in itertools.product("07.+-e ", repeat=length)
]
EDGE_CASE_CELLS = [
    "NaN",
    "nan",
    "Infinity",
    "-inf",
    "1d",
    "1f",
    "0x1p3",
    "1_000",
    "7\t",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
INTEGER_BOUNDARY_CELLS = [
    str(sign * 2**bits + offset)
    for sign in (1, -1)
    for bits in (31, 63)
    for offset in (-1, 0)
]
CELLS = [
    *SHORT_CELLS,
    *EDGE_CASE_CELLS,
    *INTEGER_BOUNDARY_CELLS,
    "0" * 30 + "1",
    "1e999",
]


def reference_cast(cell, cell_type):
    if cell_type == "double":
        return (
            float(cell)
            if re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", cell, re.ASCII
            )
            else None
        )
    limit = {"int": 2**31, "bigint": 2**63}[cell_type]
    return (
        int(cell)
        if re.fullmatch(r"[+-]?\d+", cell, re.ASCII) and -limit <= int(cell) < limit
        else None
    )


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(
        [(cell, cell) for cell in CELLS], "text string, cell string"
    )


@pytest.mark.parametrize("cell_type", ["int", "bigint", "double"])
def test_cast_accepts_only_well_formed_numbers(cells, cell_type):
    expected = [(cell, reference_cast(cell, cell_type)) for cell in CELLS]
    assert_same_rows(cast_cells(cells, {"cell": cell_type}).collect(), expected)


@pytest.mark.parametrize("plain", ["false", "numerals"])
def test_infers_narrowest_type_that_parses_cell(cells, plain):
    result_df = cells.withColumn("numerals", has_only_numeric_chars(["cell"])).select(
        "text", narrowest_type_index("cell", plain)
    )
    for cell, type_index in result_df.collect():
        valid_types = [
            cell_type
            for cell_type in CELL_TYPES[:-1]
            if reference_cast(cell, cell_type) is not None
        ]
        assert CELL_TYPES[type_index] == [*valid_types, "string"][0], cell
