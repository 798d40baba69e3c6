"""Read Parquet tables at ``<tables_dir>/<name>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibblefit.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
