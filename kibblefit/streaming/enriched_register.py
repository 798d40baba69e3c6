"""Incrementally maintain the dog register, with each row enriched with its owner's dog count.

Dog rows are append-only. The counts are stored in a separate table and joined at read time, so adding a dog
for a large owner such as a shelter updates one count instead of rewriting all of that owner's rows.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import DOG_COUNT, OWNER
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import (
    SizedFrame,
    checkpoint_and_measure,
    measured_in_cache,
)
from kibblefit.streaming.tables import AppendTable, AdditiveTable

_DOG_KEY_COLUMNS = ["origin", "origin_id"]
_DOG_SCHEMA = (
    f"origin string, origin_id bigint, {OWNER} bigint, rasse1 string, gj string"
)


class EnrichedRegister:
    """One row per dog with an owner, keyed by ``origin`` (``register`` or ``arrival``) and ``origin_id``.

    Batch 0 holds the register and later batches hold arrivals. A batch is committed when its counts are published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.dogs = AppendTable(spark, f"{path}/dogs", _DOG_SCHEMA)
        self.counts = AdditiveTable(
            spark, f"{path}/counts", f"{OWNER} bigint, {DOG_COUNT} bigint", [OWNER]
        )

    def start_from(self, register: DataFrame) -> None:
        """Initialize the table from ``register`` unless it is already initialized."""
        if not self.dogs.batches():
            self.dogs.add(_select_owned_dogs(register, "register", "entry_id"), 0)
        self._count_stored_dogs()

    def merge(self, arrivals: DataFrame) -> None:
        """Insert new arrivals and increment their owners' counts without scanning the register.

        Idempotent: previously merged arrivals are ignored, even when mixed with new ones.
        """
        batch_ids = self.dogs.batches()
        if not batch_ids:
            raise RuntimeError("there is no starting table to merge into")
        dogs = _select_owned_dogs(arrivals, "arrival", "arrival_id").distinct()
        with measured_in_cache(
            dogs, first=F.min("origin_id"), last=F.max("origin_id")
        ) as incoming:
            with measured_in_cache(
                _exclude_already_merged(incoming, self.dogs.read_batches(batch_ids[1:]))
            ) as new_dogs:
                if new_dogs.n_rows:
                    self.dogs.add(new_dogs.rows, batch_ids[-1] + 1)
        self._count_stored_dogs()

    def read(self) -> DataFrame:
        """Return the dogs with ``anzahl`` as of the last committed batch. Only counts above 1 are joined."""
        live_batch_ids = self.counts.live_batches()
        dogs = self.dogs.read_batches(
            range(live_batch_ids[-1] + 1) if live_batch_ids else []
        )
        multi_dog_owners = checkpoint_and_measure(
            self.counts.as_of(live_batch_ids).filter(F.col(DOG_COUNT) > 1)
        )
        enriched_df = lookup_join(
            dogs,
            multi_dog_owners,
            [OWNER],
            spread_by=_DOG_KEY_COLUMNS,
            how="left",
            key_counts=multi_dog_owners.rows,
        )
        return enriched_df.fillna(1, DOG_COUNT)

    def _count_stored_dogs(self) -> None:
        """Publish counts for every stored batch that lacks them, including batches interrupted by a crash."""
        last_counted_id = max(self.counts.batches(), default=-1)
        for batch_id in self.dogs.batches()[last_counted_id + 1 :]:
            self.counts.add(
                count_by(self.dogs.read_batches([batch_id]), [OWNER], DOG_COUNT),
                batch_id,
            )


def split_into_time_batches(
    feed: DataFrame, time_col: str, n_batches: int
) -> list[DataFrame]:
    """Split an archived feed into consecutive equal intervals of ``time_col``, a non-null ``timestamp_ntz`` column."""
    min_time, max_time = feed.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return []
    start_times = [
        min_time + (max_time - min_time) * i / n_batches for i in range(n_batches)
    ]
    lower_bounds = [
        F.lit(start_time.isoformat()).cast("timestamp_ntz")
        for start_time in start_times
    ]
    predicates = [
        (F.col(time_col) >= start) & (F.col(time_col) < end)
        for start, end in pairwise(lower_bounds)
    ]
    return [
        feed.filter(predicate)
        for predicate in (*predicates, F.col(time_col) >= lower_bounds[-1])
    ]


def _select_owned_dogs(dogs: DataFrame, origin: str, id_col: str) -> DataFrame:
    return dogs.filter(F.col(OWNER).isNotNull()).select(
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("origin_id"),
        OWNER,
        "rasse1",
        F.col("geburtsjahr_hund").alias("gj"),
    )


def _exclude_already_merged(incoming: SizedFrame, existing: DataFrame) -> DataFrame:
    """Anti-join the incoming dogs against ``existing``, reading only stored IDs within the batch's ID range."""
    existing_ids = existing.select("origin_id")
    existing_ids = existing_ids.filter(
        F.col("origin_id").between(incoming.figures["first"], incoming.figures["last"])
    )
    incoming_ids = incoming.bounding(incoming.rows.select("origin_id"))
    if incoming_ids.fits_broadcast:
        existing_ids = F.broadcast(
            existing_ids.join(F.broadcast(incoming_ids.rows), "origin_id", "left_semi")
        )
    return incoming.rows.join(existing_ids, "origin_id", "left_anti")
