"""Data quality checks, summary statistics and feature preparation for the cereal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibblefit.domain import (
    ALL_FEATURES,
    DEFAULT_SEED,
    NUMERIC_COLUMNS,
    RATING,
    RATING_TEST_FRACTION,
    UNKNOWN_MARKER,
)
from kibblefit.functions.aggregates import approx_summary_stats
from kibblefit.functions.expressions import all_finite, feature_array, non_finite_reason
from kibblefit.operators.profile import audit_numeric_columns
from kibblefit.operators.splits import split_at_random
from kibblefit.operators.summary import compare_distributions, summarize_columns
from kibblefit.plans.cereals.inputs import (
    read_cereals,
    deduplicate_submissions,
    read_submissions,
    read_training_rows,
)
from kibblefit.sources import storage
from kibblefit.sources.triage import REASON_COL

_QUARTILE_ACCURACY = 20_000


def cereal_feature_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count each numeric column's missing values, -1 sentinels and the rows it alone excludes from a regression.

    The null, non-finite, sentinel and valid counts sum to the total row count.
    """
    return audit_numeric_columns(
        read_cereals(spark, tables), NUMERIC_COLUMNS, UNKNOWN_MARKER
    )


def cereal_numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column.

    Each column is summarised over its own finite values. Quartiles are observed values, never interpolated.
    """
    return summarize_columns(read_cereals(spark, tables), NUMERIC_COLUMNS)


def recipe_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each numeric column's distribution drift between the training cereals and the submissions.

    ``distance`` ranges from 0 (identical) to 1 (no overlap). A high value indicates that the models need retraining.
    """
    return compare_distributions(
        read_cereals(spark, tables),
        deduplicate_submissions(read_submissions(spark, tables)),
        NUMERIC_COLUMNS,
    )


def rating_quartiles_by_maker(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise ratings by manufacturer. Quartiles use a mergeable sketch, so skewed groups add no extra cost."""
    rated_df = read_training_rows(spark, tables, features=[])
    return rated_df.groupBy("mfr").agg(
        *approx_summary_stats(RATING, "n_rated", _QUARTILE_ACCURACY)
    )


def cereal_feature_vectors(
    spark: SparkSession, tables: str, quarantine: str | None = None
) -> DataFrame:
    """Assemble each complete row's 12 features into a vector and quarantine the rest, listing their invalid columns.

    Quarantined rows are written to a new table at ``quarantine``, which defaults to a path in shared storage.
    """
    incomplete_df = read_cereals(spark, tables).filter(~all_finite(*NUMERIC_COLUMNS))
    quarantine = quarantine or storage.new_scratch_path(spark, "incomplete-cereals")
    incomplete_df.withColumn(
        REASON_COL, non_finite_reason(NUMERIC_COLUMNS)
    ).write.parquet(quarantine)
    complete_df = read_training_rows(spark, tables, ALL_FEATURES)
    return complete_df.select(
        "cereal_id", feature_array(ALL_FEATURES).alias("features"), RATING
    )


def cereal_random_split(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each cereal to a reproducible random train/test split of approximately 80/20."""
    return split_at_random(
        read_cereals(spark, tables).select("cereal_id"),
        "cereal_id",
        RATING_TEST_FRACTION,
        seed,
    )
