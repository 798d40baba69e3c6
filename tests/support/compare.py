import math

import duckdb

from kibblefit.sources.schemas import TABLE_SCHEMAS


def run_sql(statement, tables):
    """Run a DuckDB statement on a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'"
            )
        relation = connection.sql(statement)
        return list(relation.columns), relation.fetchall()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal as multisets, comparing floats within ``tolerance`` and treating NaNs as equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row):
    """Sort by non-float values first, so floating-point noise cannot reorder rows that differ elsewhere."""
    cells = [
        cell
        for value in row
        for cell in (value if isinstance(value, list) else [value])
    ]
    exact_keys = [repr(cell) for cell in cells if not isinstance(cell, float)]
    return exact_keys, [
        f"{cell + 0.0:.7g}" if isinstance(cell, float) else "" for cell in cells
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
