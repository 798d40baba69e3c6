"""Column-level table profiles, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.functions.expressions import all_finite, literal_array, quoted
from kibblefit.operators.frames import create_local_df, unpivot_columns
from kibblefit.operators.joins import count_by


def profile_columns(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return each column's position, data type, row count, and exact null and distinct counts.

    ``key`` is assumed to be unique, so its values are counted without being shuffled.
    """
    masked_df = (
        df.withColumn(key, F.when(F.col(quoted(key)).isNotNull(), "")) if key else df
    )
    non_null_df = unpivot_columns(masked_df, df.columns, "string").dropna(
        subset="value"
    )
    value_counts_df = count_by(non_null_df, ["column_name", "value"], "n")
    all_columns_df = create_local_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, n bigint",
    )
    stats_df = (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_filled"), F.count("value").alias("n_values"))
        .withColumn("n_rows", df.agg(F.count("*")).scalar())
    )
    name = F.col("column_name")
    position = F.array_position(literal_array(df.columns, "string"), name).cast("int")
    types = literal_array([column_type for _, column_type in df.dtypes], "string")
    return stats_df.select(
        position.alias("column_no"),
        name,
        F.element_at(types, position).alias("column_type"),
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        F.when(name == F.lit(key), F.col("n_filled"))
        .otherwise(F.col("n_values"))
        .alias("n_distinct"),
    )


def audit_numeric_columns(
    df: DataFrame, columns: Sequence[str], sentinel: float
) -> DataFrame:
    """Count the null, non-finite, ``sentinel`` and valid values in each numeric column.

    ``n_only_gap`` counts the rows that a model would drop solely because this column is null or non-finite.
    """
    n_missing = sum((~all_finite(name)).cast("int") for name in columns)
    unpivoted_df = unpivot_columns(
        df.withColumn("_gaps", n_missing), columns, "double", keep=["_gaps"]
    )
    value = F.col("value")
    is_finite = all_finite("value")
    checks = {
        "n_null": value.isNull(),
        "n_not_finite": value.isNotNull() & ~is_finite,
        "n_marker": value == sentinel,
        "n_good": is_finite & (value != sentinel),
        "n_only_gap": ~is_finite & (F.col("_gaps") == 1),
    }
    all_columns_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return (
        unpivoted_df.withColumns(checks)
        .unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*(F.count_if(name).alias(name) for name in checks))
    )
