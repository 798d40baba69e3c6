"""Streaming jobs for the feed of newly registered dogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kibblefit.domain import AGE_CLASS, AGE_INPUTS, DOG_COUNT, OWNER, REPORTED_BREEDS
from kibblefit.functions.breeds import (
    BREED_COLUMNS,
    purebred_counts,
    purebred_percentages,
)
from kibblefit.models.classifier import Classifier
from kibblefit.operators.layout import cached
from kibblefit.sources import storage
from kibblefit.streaming.feeds import deduplicate_stream
from kibblefit.streaming.job import StreamJob, build_idempotent_batch_writer
from kibblefit.streaming.tables import AppendTable, UpsertTable

_ID_COL = "arrival_id"


class OwnerCounts(StreamJob):
    """Maintains each owner's count of newly registered dogs and latest registration time in ``<folder>/counts``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{OWNER} bigint, {DOG_COUNT} bigint, last_registered_at timestamp_ntz"
        self.table = UpsertTable(spark, f"{self.folder}/counts", schema, [OWNER])

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        counts = (
            deduplicate_stream(feed.select(_ID_COL, OWNER, "registered_at"), _ID_COL)
            .groupBy(OWNER)
            .agg(
                F.count("*").alias(DOG_COUNT),
                F.max("registered_at").alias("last_registered_at"),
            )
        )
        return build_idempotent_batch_writer(counts, self.table.has, self.table.add)


class DailyPurebredShares(StreamJob):
    """Tracks each reported breed's share of daily registrations. Late messages count toward their event date."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "registered_on date, n_dogs bigint, " + ", ".join(
            f"n_{breed_key} bigint" for breed_key in REPORTED_BREEDS
        )
        self.table = UpsertTable(
            spark, f"{self.folder}/days", schema, ["registered_on"]
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "registered_on", "n_dogs", *purebred_percentages(F.col("n_dogs"))
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        registration_date = F.col("registered_at").cast("date").alias("registered_on")
        dogs = deduplicate_stream(
            feed.dropna(subset="registered_at").select(
                _ID_COL, registration_date, *BREED_COLUMNS
            ),
            _ID_COL,
        )
        daily_counts = dogs.groupBy("registered_on").agg(
            F.count("*").alias("n_dogs"), *purebred_counts()
        )
        return build_idempotent_batch_writer(
            daily_counts, self.table.has, self.table.add
        )


class AgePredictions(StreamJob):
    """Writes the predicted owner age class for each arrival to ``<folder>/predictions``.

    The network is trained on ``register`` on the first run only. Every run loads it from
    ``<folder>/model``.
    """

    def __init__(
        self, spark: SparkSession, register: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._register = register
        schema = f"{_ID_COL} bigint, scored boolean, probabilities array<double>, predicted_class string"
        self.table = AppendTable(spark, f"{self.folder}/predictions", schema)

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        model_path = f"{self.folder}/model"
        if not storage.exists(self.spark, model_path):
            Classifier.fit(self._register, AGE_INPUTS, AGE_CLASS).save(
                self.spark, model_path
            )
        classifier = Classifier.load(self.spark, model_path)

        def write_batch(arrivals: DataFrame, batch_id: int) -> None:
            with cached(arrivals):
                self.table.add(
                    classifier.predict_row_by_row(arrivals, spread_by=[_ID_COL]),
                    batch_id,
                )

        return build_idempotent_batch_writer(
            deduplicate_stream(feed.select(_ID_COL, *AGE_INPUTS), _ID_COL),
            self.table.has,
            write_batch,
        )
