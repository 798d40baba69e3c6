"""Incremental Parquet tables in which each batch is committed atomically as the partition ``batch=<id>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kibblefit.operators.frames import create_local_df
from kibblefit.sources import storage

_BATCH_COL = "batch"
_SNAPSHOT_MARKER = "_FULL_COPY"

# Maximum number of batches between full snapshots of a keyed table. A snapshot lets readers skip earlier batches.
FULL_COPY_EVERY = 32
# After this many batches, a snapshot is written as soon as the deltas are larger in total than the last snapshot.
EARLIEST_SNAPSHOT = 4


class AppendTable:
    """Append-only table. Supports a single writer and can be read as plain Parquet."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix(f"{_BATCH_COL}="))
            for name in storage.list_dir(self._spark, self._path)
        )

    def has(self, batch_id: int) -> bool:
        return storage.exists(self._spark, self._partition(batch_id))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        storage.publish_table(rows.select(*self.columns), self._partition(batch_id))

    def read(self) -> DataFrame:
        return self.read_batches(self.batches())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._rows_of(batch_ids).drop(_BATCH_COL)

    def _rows_of(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self._schema}, {_BATCH_COL} bigint"
        if not batch_ids:
            return create_local_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._partition, batch_ids))
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH_COL}={batch_id}"


class UpsertTable(AppendTable):
    """Merge-on-read table of the latest row per key. Batches write only changed rows, so cost scales with batch size."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key, writing a full snapshot if one is due."""
        live_batch_ids = self.live_batches()
        if not self._is_due_for_full_copy(live_batch_ids):
            super().add(rows, batch_id)
            return
        versions_df = self._rows_of(live_batch_ids).unionByName(
            rows.select(*self.columns, F.lit(batch_id).alias(_BATCH_COL))
        )

        def write_snapshot(output_dir: str) -> None:
            self._current(versions_df).write.parquet(output_dir)
            storage.write_text_atomically(
                self._spark, f"{output_dir}/{_SNAPSHOT_MARKER}", ""
            )

        storage.write_atomically(self._spark, self._partition(batch_id), write_snapshot)

    def read(self) -> DataFrame:
        return self.as_of(self.live_batches())

    def as_of(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the table as it was when :meth:`live_batches` returned ``batch_ids``."""
        return (
            self._current(self._rows_of(batch_ids))
            if len(batch_ids) > 1
            else self.read_batches(batch_ids)
        )

    def versions(self) -> DataFrame:
        """Return the current rows plus some superseded versions. Cheaper than :meth:`read`, which merges them."""
        return self.read_batches(self.live_batches())

    def live_batches(self) -> list[int]:
        """Return the batch IDs from the latest snapshot on. Earlier batches are never read again and may be archived."""
        batch_ids = self.batches()
        for index in reversed(range(1, len(batch_ids))):
            if storage.exists(
                self._spark, f"{self._partition(batch_ids[index])}/{_SNAPSHOT_MARKER}"
            ):
                return batch_ids[index:]
        return batch_ids

    def _is_due_for_full_copy(self, live_batch_ids: Sequence[int]) -> bool:
        if len(live_batch_ids) >= FULL_COPY_EVERY:
            return True
        if len(live_batch_ids) < EARLIEST_SNAPSHOT:
            return False
        snapshot_size, *delta_sizes = (
            storage.get_size_bytes(self._spark, self._partition(batch_id))
            for batch_id in live_batch_ids
        )
        return sum(delta_sizes) > snapshot_size

    def _current(self, versions_df: DataFrame) -> DataFrame:
        agg_exprs = [
            self._combined(name).alias(name)
            for name in self.columns
            if name not in self.key
        ]
        return versions_df.groupBy(*self.key).agg(*agg_exprs).select(*self.columns)

    def _combined(self, column: str) -> Column:
        return F.max_by(column, _BATCH_COL)


class AdditiveTable(UpsertTable):
    """Table of running totals per key. Batches write increments, so they need not read the previous totals."""

    def _combined(self, column: str) -> Column:
        return F.sum(column)
