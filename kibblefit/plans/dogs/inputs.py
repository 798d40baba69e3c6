"""Input readers shared by the dog queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import AGE_CLASS, OWNER
from kibblefit.sources.tables import read_table


def read_dogs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "dog_register")


def read_owned_dogs(spark: SparkSession, tables: str) -> DataFrame:
    return read_dogs(spark, tables).filter(F.col(OWNER).isNotNull())


def read_labelled_dogs(spark: SparkSession, tables: str) -> DataFrame:
    """Read the dogs with a non-null owner age class."""
    return read_dogs(spark, tables).filter(F.col(AGE_CLASS).isNotNull())


def read_unique_arrivals(
    spark: SparkSession, tables: str, columns: Sequence[str]
) -> DataFrame:
    """Read the ID and ``columns`` of new registrations, deduplicated. Assumes redelivered records are identical."""
    return (
        read_table(spark, tables, "dog_arrivals")
        .select("arrival_id", *columns)
        .distinct()
    )
