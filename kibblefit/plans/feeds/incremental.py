"""Streaming jobs and the register upsert, run until all available data in the feed tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibblefit.sources import storage
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT
from kibblefit.sources.tables import read_table, table_path
from kibblefit.streaming.cereals import (
    CsvIngest,
    DailyEstimateErrors,
    FeatureSummary,
    LinearRefit,
    SubmissionScores,
)
from kibblefit.streaming.dogs import AgePredictions, DailyPurebredShares, OwnerCounts
from kibblefit.streaming.enriched_register import (
    EnrichedRegister,
    split_into_time_batches,
)
from kibblefit.streaming.feeds import stream_lines, stream_table


def stream_csv_ingest(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Ingest cereal CSV files into a model-ready table and return accepted and quarantined line counts per file.

    A line is accepted if its rating and 12 features are finite numbers.
    """
    return CsvIngest(spark, state).catch_up(
        stream_lines(spark, table_path(tables, "cereal_csv_lines"), CEREAL_CSV_LAYOUT)
    )


def stream_dogs_per_owner(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Maintain each owner's running count of new registrations and latest registration time."""
    return OwnerCounts(spark, state).catch_up(
        stream_table(spark, tables, "dog_arrivals")
    )


def enriched_register_upsert(
    spark: SparkSession, tables: str, state: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert new registrations into the enriched register in batches ordered by ``sent_at`` and return the result.

    Each batch idempotently inserts its new dogs and updates ``anzahl`` on all rows of the affected owners.
    The result matches a full rebuild. Dogs with a null owner are excluded.
    """
    register = EnrichedRegister(
        spark, state or storage.new_scratch_path(spark, "enriched-register")
    )
    register.start_from(read_table(spark, tables, "dog_register"))
    for batch_df in split_into_time_batches(
        read_table(spark, tables, "dog_arrivals"), "sent_at", n_batches
    ):
        register.merge(batch_df)
    return register.read()


def stream_purebred_share_daily(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Compute each reported breed's purebred percentage of daily registrations, including late-arriving data.

    Late messages update the result for their event date. Messages without a registration time are ignored.
    """
    return DailyPurebredShares(spark, state).catch_up(
        stream_table(spark, tables, "dog_arrivals")
    )


def stream_feature_summary(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Maintain running statistics for each numeric submission column to detect drift from the training data.

    Quartiles are approximate, with a relative rank error of 0.001. All other statistics are exact.
    """
    return FeatureSummary(spark, state).catch_up(
        stream_table(spark, tables, "cereal_submissions")
    )


def stream_score_submissions(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Predict each complete submission's rating exactly once with a saved linear model.

    The model is fitted on the first run and reused across restarts. Incomplete submissions are quarantined.
    """
    job = SubmissionScores(spark, read_table(spark, tables, "cereals"), state)
    return job.catch_up(stream_table(spark, tables, "cereal_submissions"))


def stream_linear_refit(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Update the linear model's coefficients with each batch of rated submissions, without rereading earlier rows.

    The result matches a full refit on the cereals and all rated submissions. Each batch publishes an updated model.
    """
    job = LinearRefit(spark, read_table(spark, tables, "cereals"), state)
    return job.catch_up(stream_table(spark, tables, "cereal_submissions"))


def stream_estimate_error_daily(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Compute each deployed rating model's daily RMSE from its stream of logged predictions.

    A prediction is included if it has a timestamp, is finite, and its cereal has a finite rating.
    """
    job = DailyEstimateErrors(spark, read_table(spark, tables, "cereals"), state)
    return job.catch_up(stream_table(spark, tables, "rating_estimates"))


def stream_age_predictions(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Predict the owner's age class for each new registration using a saved network and its vocabularies.

    The network is trained on the first run and reused across restarts. Dogs with an unseen feature value
    are not ``scored``.
    """
    job = AgePredictions(spark, read_table(spark, tables, "dog_register"), state)
    return job.catch_up(stream_table(spark, tables, "dog_arrivals"))
