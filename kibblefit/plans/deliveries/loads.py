"""Loading and validation of the raw CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.sources import delimited, storage
from kibblefit.sources.lines import read_lines
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT, DOG_CSV_LAYOUT
from kibblefit.sources.tables import table_path
from kibblefit.sources.triage import write_triage

_FILE_SETS = {
    "dogs": ("dog_csv_lines", DOG_CSV_LAYOUT),
    "cereals": ("cereal_csv_lines", CEREAL_CSV_LAYOUT),
}


def dog_csv_text_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the register files by header with all fields as strings, so no values are lost to casting."""
    return delimited.read_by_header(
        _read_table_lines(spark, tables, "dog_csv_lines"), DOG_CSV_LAYOUT
    ).drop("line_text")


def dog_csv_typed_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the register files into a typed table and quarantine malformed lines with a rejection reason.

    A line must have exactly ten fields, and its owner and birth year must be digits or missing. Values such as
    ``NA`` and ``null`` are treated as missing. Returns the accepted rows, read back from the written table.
    """
    validated_df = delimited.read_strict(
        _read_table_lines(spark, tables, "dog_csv_lines"), DOG_CSV_LAYOUT
    )
    return write_triage(
        validated_df, storage.new_scratch_path(spark, "typed-dogs")
    ).accepted.drop("line_id")


def cereal_csv_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the cereal files into a typed table, allowing missing or extra fields. Unparseable numbers become null."""
    column_types = CEREAL_CSV_LAYOUT.types
    raw_df = delimited.read_by_header(
        _read_table_lines(spark, tables, "cereal_csv_lines"),
        CEREAL_CSV_LAYOUT,
        required=list(column_types),
    )
    typed_df = delimited.cast_cells(raw_df, column_types).select(
        "file_name", *column_types
    )
    return storage.write_table(
        typed_df, storage.new_scratch_path(spark, "typed-cereals")
    )


def cereal_csv_inferred_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the cereal files, casting each column to the narrowest inferred type that fits all its values."""
    raw_df = delimited.read_by_header(
        _read_table_lines(spark, tables, "cereal_csv_lines"), CEREAL_CSV_LAYOUT
    )
    column_types = delimited.TypeInference(raw_df, CEREAL_CSV_LAYOUT).types()
    return delimited.cast_cells(raw_df, column_types).drop("line_text")


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Return the inferred type and value count of each column in the dog and cereal files.

    The type is the first of ``int``, ``bigint``, ``double`` and ``string`` that fits every non-missing value
    across all files, so a single non-numeric value makes the column a string.
    """
    schema_dfs = []
    for file_set, (table, layout) in _FILE_SETS.items():
        header, records_df = delimited.split_header_and_records(
            _read_table_lines(spark, tables, table), layout
        )
        schema_df = delimited.TypeInference(
            delimited.split_cells(records_df, header), layout
        ).table()
        schema_dfs.append(schema_df.select(F.lit(file_set).alias("file_set"), "*"))
    return reduce(DataFrame.union, schema_dfs)


def csv_line_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count each file's data lines and the blank, short and long lines that a permissive read would hide.

    Headers are excluded. Short and long lines have too few or too many fields, based on commas outside double quotes.
    """
    audit_dfs = (
        delimited.audit_lines(_read_table_lines(spark, tables, table), layout).select(
            F.lit(file_set).alias("file_set"), "*"
        )
        for file_set, (table, layout) in _FILE_SETS.items()
    )
    return reduce(DataFrame.union, audit_dfs)


def _read_table_lines(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return read_lines(spark, table_path(tables, table_name))
