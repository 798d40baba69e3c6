"""Shared streaming job infrastructure: storage directory, checkpointing and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kibblefit.sources import storage

# Deduplication state grows with the stream, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base streaming job. Stores its checkpoint and tables in ``folder``; reusing the folder resumes the job."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or storage.new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from storage."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and configure its sink."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _session_defaults(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def build_idempotent_batch_writer(
    stream_df: DataFrame,
    is_committed: Callable[[int], bool],
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a sink that calls ``write_batch(batch_df, batch_id)`` once per micro-batch with the updated rows.

    ``write_batch`` must commit atomically. After a crash, Spark replays the last batch. If it was already
    committed, it is not written again, but it is still evaluated because the state store would not advance otherwise.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
