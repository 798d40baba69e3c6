"""Input datasets for the cereal queries. The -1 sentinel is treated as a regular number throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kibblefit.domain import RATING
from kibblefit.models.moments import Moments, compute_moments
from kibblefit.operators.frames import filter_complete_rows
from kibblefit.sources.tables import read_table


def read_cereals(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cereals")


def read_training_rows(
    spark: SparkSession, tables: str, features: Sequence[str]
) -> DataFrame:
    """Read the cereals with a finite rating and finite ``features``."""
    return filter_complete_rows(read_cereals(spark, tables), [*features, RATING])


def read_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw recipe submissions, including duplicates."""
    return read_table(spark, tables, "cereal_submissions")


def deduplicate_submissions(submissions_df: DataFrame) -> DataFrame:
    """Keep one row per submission. Call this after scoring to avoid shuffling the feature columns."""
    return submissions_df.dropDuplicates(["submission_id"])


def read_holdout_rows(
    spark: SparkSession, tables: str, features: Sequence[str]
) -> DataFrame:
    """Read the deduplicated, rated submissions with finite ``features``. These are never used for training."""
    return deduplicate_submissions(
        filter_complete_rows(read_submissions(spark, tables), [*features, RATING])
    )


def compute_training_moments(
    spark: SparkSession, tables: str, features: Sequence[str]
) -> Moments:
    return compute_moments(
        read_training_rows(spark, tables, features), [*features, RATING]
    )


def training_and_holdout_rows(
    spark: SparkSession, tables: str, features: Sequence[str]
) -> list[DataFrame]:
    return [
        read_training_rows(spark, tables, features),
        read_holdout_rows(spark, tables, features),
    ]
