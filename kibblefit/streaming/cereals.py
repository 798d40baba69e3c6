"""Streaming jobs for cereal CSV files, submitted recipes and logged rating estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kibblefit.domain import NUMERIC_COLUMNS, NUTRITION_FEATURES, RATING
from kibblefit.functions.aggregates import (
    QUARTILES,
    approx_summary_stats,
    squared_error,
)
from kibblefit.functions.expressions import all_finite, feature_array, non_finite_reason
from kibblefit.models.linear import (
    build_coefficient_table,
    fit_linear,
    load_model,
    save_model,
)
from kibblefit.models.moments import Moments, compute_moments
from kibblefit.operators.frames import filter_complete_rows, unpivot_columns
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import measured_in_cache
from kibblefit.sources import storage
from kibblefit.sources.delimited import cast_cells, filter_data_lines, split_cells
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT, to_ddl
from kibblefit.sources.triage import (
    REASON_COL,
    TriageResult,
    write_triage_atomically,
    read_triage,
    build_triage_stream_writer,
)
from kibblefit.streaming.feeds import deduplicate_stream, with_header_check
from kibblefit.streaming.job import StreamJob, build_idempotent_batch_writer
from kibblefit.streaming.tables import UpsertTable

_ID_COL = "submission_id"
_MODEL_COLUMNS = (*NUTRITION_FEATURES, RATING)


class CsvIngest(StreamJob):
    """Appends cereal CSV lines to ``<folder>/cereals``, quarantining those that a model cannot use.

    Cells are parsed by position, so a file with a mismatched header is quarantined entirely.
    """

    _TYPES = {**CEREAL_CSV_LAYOUT.types, **dict.fromkeys(NUMERIC_COLUMNS, "double")}

    def stored(self) -> TriageResult:
        schema = f"file_name string, line_text string, {to_ddl(self._TYPES)}, {REASON_COL} string, batch bigint"
        return read_triage(self.spark, f"{self.folder}/cereals", schema)

    def result(self) -> DataFrame:
        """Return the accepted and quarantined line counts and the mean accepted rating for each file."""
        triage = self.stored()
        lines = triage.accepted.select("file_name", RATING).unionByName(
            triage.quarantined.select("file_name", REASON_COL), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            F.count(RATING).alias("n_stored"),
            F.count(REASON_COL).alias("n_quarantined"),
            F.avg(RATING).alias("mean_rating"),
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        storage.ensure_dir(self.spark, f"{self.folder}/cereals")
        return build_idempotent_batch_writer(
            feed,
            lambda batch_id: storage.exists(self.spark, self._path(batch_id)),
            self._store,
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        with with_header_check(lines) as checked_lines:
            typed_df = cast_cells(
                split_cells(filter_data_lines(checked_lines), list(self._TYPES)),
                self._TYPES,
            )
            reason = F.when(
                F.col("other_header"), "its file has another header"
            ).otherwise(non_finite_reason(NUMERIC_COLUMNS))
            write_triage_atomically(
                typed_df.withColumn(REASON_COL, reason).drop("other_header"),
                self._path(batch_id),
            )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/cereals/batch={batch_id}"


class FeatureSummary(StreamJob):
    """Maintains summary statistics for each numeric column of the submissions. Quartiles use a mergeable sketch."""

    _ACCURACY = 1000

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        stat_types = dict.fromkeys(
            ("mean", "std_dev", "minimum", *QUARTILES, "maximum"), "double"
        )
        schema = f"column_name string, n_values bigint, {to_ddl(stat_types)}"
        self.table = UpsertTable(
            spark, f"{self.folder}/summary", schema, ["column_name"]
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        recipes = deduplicate_stream(feed.select(_ID_COL, *NUMERIC_COLUMNS), _ID_COL)
        values = unpivot_columns(recipes, NUMERIC_COLUMNS, "double").filter(
            all_finite("value")
        )
        summary = values.groupBy("column_name").agg(
            *approx_summary_stats("value", "n_values", self._ACCURACY)
        )
        return build_idempotent_batch_writer(summary, self.table.has, self.table.add)


class SubmissionScores(StreamJob):
    """Writes a predicted rating for each submitted recipe to ``<folder>/scores``, quarantining incomplete recipes.

    The model is fitted on ``cereals`` on the first run only. Every run loads it from ``<folder>/model.json``.
    """

    def __init__(
        self, spark: SparkSession, cereals: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._cereals = cereals

    def stored(self) -> TriageResult:
        schema = f"{_ID_COL} bigint, submitted_at timestamp_ntz, prediction double, features array<double>, {REASON_COL} string"
        return read_triage(self.spark, f"{self.folder}/scores", schema)

    def result(self) -> DataFrame:
        return self.stored().accepted.drop("features")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        model_path = f"{self.folder}/model.json"
        if not storage.exists(self.spark, model_path):
            save_model(
                self.spark,
                fit_linear(_compute_rated_moments(self._cereals)),
                model_path,
            )
        model = load_model(self.spark, model_path)
        is_complete = all_finite(*model.features)
        scored_df = feed.select(
            _ID_COL,
            "submitted_at",
            F.when(is_complete, model.prediction()).alias("prediction"),
            F.when(~is_complete, feature_array(model.features)).alias("features"),
            non_finite_reason(model.features).alias(REASON_COL),
        )
        return build_triage_stream_writer(
            deduplicate_stream(scored_df, _ID_COL), f"{self.folder}/scores"
        )


class LinearRefit(StreamJob):
    """Incrementally refits the least-squares rating model on ``cereals`` and all rated submissions so far.

    Each batch merges its moments into the stored moments and publishes them, with the new coefficients, as the
    next ``<folder>/models/<version>.json``. Version 0 is fitted on ``cereals`` alone. No row is read twice.
    """

    def __init__(
        self, spark: SparkSession, cereals: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._cereals = cereals

    def result(self) -> DataFrame:
        file_names = storage.list_dir(self.spark, f"{self.folder}/models")
        latest_version = max(
            (int(name.removesuffix(".json")) for name in file_names), default=0
        )
        return build_coefficient_table(self.spark, self._moments(latest_version))

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        def is_committed(batch_id: int) -> bool:
            return storage.exists(self.spark, self._path(batch_id + 1))

        def write_batch(recipes: DataFrame, batch_id: int) -> None:
            self._publish(
                self._moments(batch_id) + compute_moments(recipes, _MODEL_COLUMNS),
                batch_id + 1,
            )

        rated_df = filter_complete_rows(feed, _MODEL_COLUMNS).select(
            _ID_COL, *_MODEL_COLUMNS
        )
        return build_idempotent_batch_writer(
            deduplicate_stream(rated_df, _ID_COL), is_committed, write_batch
        )

    def _moments(self, version: int) -> Moments:
        if version == 0 and not storage.exists(self.spark, self._path(0)):
            self._publish(_compute_rated_moments(self._cereals), 0)
        return Moments.from_document(
            storage.read_json(self.spark, self._path(version))["moments"]
        )

    def _publish(self, moments: Moments, version: int) -> None:
        document = {
            "model": fit_linear(moments).to_document(),
            "n_train": moments.n,
            "moments": moments.to_document(),
        }
        storage.write_json_atomically(self.spark, self._path(version), document)

    def _path(self, version: int) -> str:
        return f"{self.folder}/models/{version}.json"


class DailyEstimateErrors(StreamJob):
    """Tracks the daily RMSE of each deployed model against the true ratings in ``cereals``."""

    _KEY = ("estimated_on", "model_name")

    def __init__(
        self, spark: SparkSession, cereals: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._ratings = filter_complete_rows(cereals, [RATING]).select(
            "cereal_id", RATING
        )
        schema = (
            "estimated_on date, model_name string, n_used bigint, squared_error double"
        )
        self.table = UpsertTable(spark, f"{self.folder}/errors", schema, self._KEY)

    def result(self) -> DataFrame:
        rmse = F.sqrt(F.col("squared_error") / F.col("n_used"))
        return self.table.read().select(*self._KEY, "n_used", rmse.alias("rmse"))

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        valid_df = filter_complete_rows(feed, ["prediction"]).dropna(
            subset=["estimated_at", "cereal_id"]
        )
        estimate_date = F.col("estimated_at").cast("date").alias("estimated_on")
        estimates = valid_df.select(
            "estimate_id", estimate_date, "model_name", "cereal_id", "prediction"
        )
        return build_idempotent_batch_writer(
            deduplicate_stream(estimates, "estimate_id"), self.table.has, self._store
        )

    def _store(self, estimates: DataFrame, batch_id: int) -> None:
        """Upsert the running totals for the dates and models in this batch.

        The join runs per batch because a streaming join would have a fixed plan. This way a small batch is
        broadcast, and a large one has its skewed cereal keys split across partitions.
        """
        with measured_in_cache(estimates) as sized_estimates:
            rated_df = lookup_join(
                sized_estimates, self._ratings, ["cereal_id"], spread_by=["estimate_id"]
            )
            metric_exprs = {
                "n_used": F.lit(1),
                "squared_error": squared_error(RATING, "prediction"),
            }
            increments = rated_df.withColumns(metric_exprs).select(
                *self._KEY, *metric_exprs, F.lit(True).alias("is_new")
            )
            totals = (
                increments.unionByName(self.table.read(), allowMissingColumns=True)
                .groupBy(*self._KEY)
                .agg(
                    *(F.sum(name).alias(name) for name in metric_exprs),
                    F.bool_or("is_new").alias("is_touched"),
                )
            )
            self.table.add(totals.filter("is_touched"), batch_id)


def _compute_rated_moments(cereals: DataFrame) -> Moments:
    return compute_moments(
        filter_complete_rows(cereals, _MODEL_COLUMNS), _MODEL_COLUMNS
    )
