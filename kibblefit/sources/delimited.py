"""Parse CSV lines into columns by header, with type inference, or against a declared layout.

Each line is parsed independently, so a file of any size can be processed in parallel across the cluster.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kibblefit.functions.cells import (
    CELL_TYPES,
    try_cast_cell,
    cell_count,
    is_digits,
    narrowest_type_index,
    has_only_numeric_chars,
)
from kibblefit.functions.expressions import literal_array, quoted
from kibblefit.sources.schemas import NULL_TOKENS, CsvLayout, column_name
from kibblefit.sources.triage import REASON_COL

LINE_COLUMNS = ("line_id", "file_name", "line_text")

# Maximum number of digits guaranteed not to overflow each type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}
_ONLY_NUMERALS_COL = "_only_numerals"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.filter(~F.col("is_header") & ~_is_blank()).drop("is_header")


def split_header_and_records(
    lines: DataFrame, layout: CsvLayout
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the header names and data lines, falling back to the layout's header if there are no files.

    Only one header is collected. The others are validated against it lazily: on a mismatch, reading the
    data lines raises an error that names the offending file.
    """
    header_row = lines.filter("is_header").select("line_text").first()
    header = ",".join(layout.header) if header_row is None else header_row.line_text
    error_message = F.format_string(
        "the files have different headers: %s does not have %s",
        "file_name",
        F.lit(header),
    )
    is_record = F.when(~F.col("is_header"), ~_is_blank()).when(
        F.col("line_text") != header, F.raise_error(error_message)
    )
    return tuple(next(csv.reader([header]))), lines.filter(is_record).drop("is_header")


def split_cells(
    records: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Split data lines into one string column per cell.

    Cells may be quoted and are not trimmed. Empty cells, missing cells and ``null_tokens`` become null;
    extra cells are dropped.
    """
    cell_exprs = {name: _unescape_cell(F.col(quoted(name))) for name in columns}
    if null_tokens:
        token_array = literal_array(null_tokens, "string")
        cell_exprs = {
            name: F.when(~F.array_contains(token_array, F.col(quoted(name))), cell)
            for name, cell in cell_exprs.items()
        }
    return _expand_struct(records, _parse_csv_line(columns), columns).withColumns(
        cell_exprs
    )


def select_cells(
    records: DataFrame, columns: Sequence[str], selected_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`split_cells`, but extract only ``selected_cols``.

    Most lines contain no quotes and take a fast path: a plain comma split that stops after the last selected cell.
    """
    indices = {name: columns.index(name) for name in selected_cols}
    leading_cols = columns[: max(indices.values()) + 1]
    text = F.col("line_text")
    parsed = F.transform(
        F.array(_parse_csv_line(columns)),
        lambda line: F.array(*(_unescape_cell(line[name]) for name in leading_cols)),
    )
    cell_array = F.when(text.contains('"'), parsed[0]).otherwise(
        F.split(text, ",", len(leading_cols) + 1)
    )
    cell_exprs = {
        name: F.nullif(F.get("_cells", index), F.lit(""))
        for name, index in indices.items()
    }
    return (
        _expand_struct(records, F.struct(cell_array.alias("_cells")), ["_cells"])
        .withColumns(cell_exprs)
        .drop("_cells")
    )


def resolve_columns_and_records(
    lines: DataFrame, layout: CsvLayout, required: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the column names from the file header and the data lines. Columns may be reordered or added."""
    header, records = split_header_and_records(lines, layout)
    columns = [column_name(name) for name in header]
    missing_cols = [name for name in required if name not in columns]
    if missing_cols:
        raise ValueError(
            f"the header lacks {', '.join(missing_cols)}; it has {', '.join(columns)}"
        )
    return columns, records


def read_by_header(
    lines: DataFrame,
    layout: CsvLayout,
    required: Sequence[str] = (),
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`split_cells` using the column names from the file header."""
    columns, records = resolve_columns_and_records(lines, layout, required)
    return split_cells(records, columns, null_tokens)


def cast_cells(cells: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns permissively: an invalid value becomes null and its row is kept."""
    numeric_cols = [name for name, cell_type in types.items() if cell_type != "string"]
    if not numeric_cols:
        return cells
    typed_struct = F.struct(
        *(
            try_cast_cell(name, types[name], _ONLY_NUMERALS_COL).alias(name)
            for name in numeric_cols
        )
    )
    flagged_df = cells.withColumn(
        _ONLY_NUMERALS_COL, has_only_numeric_chars(numeric_cols)
    )
    return _expand_struct(flagged_df, typed_struct, numeric_cols).select(
        *map(quoted, cells.columns)
    )


class TypeInference:
    """Infers the narrowest type that fits all values of each CSV column.

    ``layout`` is only a performance hint about which columns are likely numeric; it does not affect the result.
    """

    def __init__(self, cells: DataFrame, layout: CsvLayout):
        self._columns = [name for name in cells.columns if name not in LINE_COLUMNS]
        likely_numeric = [
            name
            for name in self._columns
            if layout.types.get(column_name(name), "string") != "string"
        ]
        self._cells = cells.withColumn(
            _ONLY_NUMERALS_COL, has_only_numeric_chars(likely_numeric)
        )
        type_indices = (
            (
                narrowest_type_index(name, _ONLY_NUMERALS_COL)
                if name in likely_numeric
                else narrowest_type_index(name)
            )
            for name in self._columns
        )
        type_names = literal_array(CELL_TYPES, "string")
        max_type_indices = F.array(*map(F.max, type_indices))
        self._figures = [
            F.transform(
                max_type_indices,
                lambda index: F.coalesce(F.get(type_names, index), F.lit("string")),
            ).alias("types"),
            F.array(*(F.count(quoted(name)) for name in self._columns)).alias("filled"),
            F.count("*").alias("n_records"),
        ]
        self._observation = Observation()

    def table(self) -> DataFrame:
        """Compute ``column_no``, ``column_name``, ``inferred_type`` and ``n_filled`` per column in a single pass."""
        col_index = F.col("place")
        return (
            self._cells.agg(*self._figures)
            .select("types", F.posexplode("filled").alias("place", "n_filled"))
            .select(
                (col_index + 1).alias("column_no"),
                F.get(literal_array(self._columns, "string"), col_index).alias(
                    "column_name"
                ),
                F.get("types", col_index).alias("inferred_type"),
                "n_filled",
            )
        )

    def types(self) -> dict[str, str]:
        """Infer the type of each column in a single pass."""
        return dict(self.table().select("column_name", "inferred_type").collect())

    def observed_cells(self) -> DataFrame:
        """Return the cells with an observation attached, avoiding an extra pass. Call :meth:`found` after a full scan."""
        return self._cells.observe(self._observation, *self._figures).drop(
            _ONLY_NUMERALS_COL
        )

    def found(self) -> tuple[dict[str, str], int]:
        """Return the observed column types and record count."""
        metrics = self._observation.get
        return (
            dict(zip(self._columns, metrics["types"], strict=True)),
            metrics["n_records"],
        )


def read_strict(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse data lines into typed columns, setting ``reason`` on rows that violate the layout.

    A line must have exactly as many cells as the layout, and integer cells must be null or contain only digits.
    """
    header, records = split_header_and_records(lines, layout)
    if header != layout.header:
        raise ValueError(
            f"expected the header {','.join(layout.header)} but found {','.join(header)}"
        )
    n_columns = len(header)
    violations = [
        F.when(cell_count(F.col("line_text")) != n_columns, f"not {n_columns} cells")
    ]
    for name, cell_type in layout.types.items():
        if cell_type in _SAFE_DIGITS:
            max_digits = _SAFE_DIGITS[cell_type]
            violations.append(
                F.when(
                    ~is_digits(name, max_digits),
                    f"{name} is not 1 to {max_digits} digits",
                )
            )
        elif cell_type == "double":
            cast_failed = (
                F.col(quoted(name)).isNotNull()
                & try_cast_cell(name, cell_type).isNull()
            )
            violations.append(F.when(cast_failed, f"{name} is not a number"))
    validated_df = split_cells(records, list(layout.types), NULL_TOKENS).withColumn(
        REASON_COL, F.concat_ws("; ", *violations)
    )
    return cast_cells(validated_df, layout.types).withColumn(
        REASON_COL, F.nullif(F.col(REASON_COL), F.lit(""))
    )


def audit_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count each file's data lines and the lines that a permissive read would skip, pad or truncate."""
    is_body = ~F.col("is_header")
    line_stats = lines.select(
        "file_name",
        (is_body & _is_blank()).alias("blank"),
        F.when(
            is_body & ~_is_blank(), cell_count(F.col("line_text")) - len(layout.header)
        ).alias("surplus"),
    )
    return line_stats.groupBy("file_name").agg(
        F.count("surplus").alias("n_data"),
        F.count_if("blank").alias("n_blank"),
        F.count_if(F.col("surplus") < 0).alias("n_short"),
        F.count_if(F.col("surplus") > 0).alias("n_long"),
    )


def _parse_csv_line(columns: Sequence[str]) -> Column:
    """Parse a line into a struct of string fields, each of which still needs :func:`_unescape_cell`."""
    if len({*columns, *LINE_COLUMNS}) < len(columns) + len(LINE_COLUMNS):
        raise ValueError(
            f"column names must differ from each other and from {LINE_COLUMNS}: {list(columns)}"
        )
    # Spark's line parser treats U+FFFF as end of line and leaks the remainder into the next row.
    # A line never contains a line feed, so that character is a safe placeholder during parsing.
    text = F.expr(r"replace(line_text, '\uFFFF', '\n')")
    return F.from_csv(
        text, ", ".join(f"{quoted(name)} string" for name in columns), {"escape": '"'}
    )


def _unescape_cell(cell: Column) -> Column:
    return F.replace(cell, F.lit("\n"), F.lit("\uffff"))


def _expand_struct(df: DataFrame, struct: Column, fields: Sequence[str]) -> DataFrame:
    """Expand the struct's ``fields`` into columns, evaluating the struct once per row.

    Uses a generator because a plain projection would be inlined into every downstream filter on one of the fields.
    """
    return df.select(
        *(quoted(name) for name in df.columns if name not in fields),
        F.inline(F.array(struct)),
    )


def _is_blank() -> Column:
    return F.ltrim("line_text") == ""
