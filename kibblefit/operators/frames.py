"""Small helpers that build, filter and reshape DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kibblefit.functions.expressions import all_finite, quoted


def to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as metrics or model parameters. Using Arrow avoids a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with finite values in all ``columns``, as the models require."""
    return df.where(all_finite(*columns))


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column like ``withColumnRenamed``, but raise ``ValueError`` if it is missing."""
    if old_name not in df.columns:
        raise ValueError(f"no column {old_name} among {', '.join(df.columns)}")
    return df.withColumnRenamed(old_name, new_name)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, so that one aggregation can cover them all."""
    value_exprs = (
        f"cast({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in columns
    )
    id_cols = [quoted(name) for name in keep]
    return df.selectExpr(*id_cols, *value_exprs).unpivot(
        id_cols, [quoted(name) for name in columns], "column_name", "value"
    )
