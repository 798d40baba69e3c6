"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan depends only on the length histogram, whose size is bounded by the sequence capacity regardless of corpus
size (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Pieces of equal length are
interchangeable, so each is assigned a slot in the plan by its rank within that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibblefit.functions.expressions import literal_array
from kibblefit.llm.batches import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from kibblefit.llm.corpus import stored, select_texts
from kibblefit.llm.tokenizing import id_table, cache_per_worker, pretokenize
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.session import get_broadcast_threshold, get_sort_range_rows

_ID_BYTES = 4
_BUCKETS_PER_TASK = 4
_MAX_HALVINGS = 5


class Placement(NamedTuple):
    """Assigns pieces of one length, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int,
    end_id: int,
    max_waste: float = 0.01,
    payload: Column | None = None,
) -> DataFrame:
    """Pack documents and return one row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Each document is tokenized and terminated with ``end_id``; ``ids`` holds a piece's tokens as little-endian 32-bit
    integers. A sequence's pieces are contiguous from offset 0 and total at most ``capacity`` tokens. Only documents
    longer than a sequence are split, unless the sequence count would exceed the minimum by more than the fraction
    ``max_waste``; then the maximum piece length is halved, up to five times. If the ids are not needed, pass
    ``payload``, an expression over ``ids``, to output instead.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Ties in length are broken by doc_id. Empty input yields an empty result.
    """
    payload_column = F.col("ids") if payload is None else payload

    def split_and_count(max_length: int) -> tuple[DataFrame, dict[int, int]]:
        pieces = split_into_pieces(docs, tokenizer, max_length, end_id)
        pieces = stored(
            pieces.select("doc_id", "start", "length", payload_column, "doc_tokens"),
            "pieces",
        )
        return pieces, dict(count_by(pieces, ["length"], "n_pieces").collect())

    pieces, histogram = split_and_count(capacity)
    max_length = _choose_max_piece_length(histogram, capacity, max_waste)
    if max_length < capacity:
        pieces, histogram = split_and_count(max_length)
    return _apply_placements(pieces, histogram, plan_packs(histogram, capacity))


def assemble_sequences(
    packed: DataFrame, *, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence: sequence_id, n_tokens, piece start ``offsets``, and padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        ids, padded_length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, max_length: int, end_id: int
) -> DataFrame:
    """Split documents into pieces of ``max_length`` tokens plus a remainder: doc_id, start, length, ids, doc_tokens."""
    get_id_table = cache_per_worker(docs.sparkSession, id_table, tokenizer)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            ids, offsets = get_id_table().spell(pretokenize(block["text"]))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // max_length)
            doc_indices = np.repeat(np.arange(len(block)), n_pieces)
            start = concat_ranges(0, n_pieces) * max_length
            length = np.minimum(doc_tokens[doc_indices] - start, max_length)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(length) * _ID_BYTES),
                pa.py_buffer(ids),
            ]
            piece_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            yield block["doc_id"].take(
                doc_indices
            ), start, length, piece_ids, doc_tokens[doc_indices]

    return map_batches(
        select_texts(docs),
        tokenize_and_split,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign piece lengths, longest first, to the shortest packs with enough remaining capacity.

    A pattern is a run of consecutive sequences with the same layout. Placing a length extends a pattern, or splits
    it if there are too few pieces. Pieces that fit no existing pack go into as few new packs as possible.
    """
    placements: list[Placement] = []
    patterns: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, count = heapq.heappop(patterns)
                per_sequence = 1
                n_packs = min(count, n_pieces - rank)
                if n_packs < count:
                    heapq.heappush(
                        patterns,
                        (used_tokens, first_sequence + n_packs, count - n_packs),
                    )
            else:
                per_sequence = min(capacity // length, n_pieces - rank)
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = (n_pieces - rank) // per_sequence
                n_sequences += n_packs
            placements.append(
                Placement(
                    length, rank, first_sequence, n_packs, per_sequence, used_tokens
                )
            )
            heapq.heappush(
                patterns, (used_tokens + per_sequence * length, first_sequence, n_packs)
            )
            rank += n_packs * per_sequence
    return placements


def _choose_max_piece_length(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> int:
    """Halve the maximum piece length, starting at ``capacity``, until ``max_waste`` or the halving limit is met."""
    min_sequences = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    max_length = capacity
    while max_length % 2 == 0 and max_length > capacity >> _MAX_HALVINGS:
        n_sequences = sum(
            placement.n_sequences
            for placement in plan_packs(histogram, capacity)
            if placement.first_offset == 0
        )
        if n_sequences <= min_sequences * (1 + max_waste):
            break
        max_length //= 2
        split_histogram: Counter[int] = Counter()
        for length, count in histogram.items():
            split_histogram[min(length, max_length)] += count
            if length > max_length:
                split_histogram[length - max_length] += count
        histogram = split_histogram
    return max_length


def _apply_placements(
    pieces: DataFrame, histogram: Mapping[int, int], placements: list[Placement]
) -> DataFrame:
    spark = pieces.sparkSession
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(list(columns), Placement._fields))
    if columns.nbytes <= get_broadcast_threshold(spark):
        plan = F.broadcast(plan)
    relative_rank = F.col("rank") - F.col("first_rank")
    joined = (
        _rank_within_length(pieces, histogram)
        .join(plan, "length")
        .filter(relative_rank >= 0)
    )
    return joined.filter(
        relative_rank < F.col("n_sequences") * F.col("per_sequence")
    ).select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length. Lengths with many rows or tokens are salted into buckets to avoid skew."""
    spark = pieces.sparkSession
    counts = np.bincount([0, *histogram], [0, *histogram.values()])
    share = np.maximum(
        *(
            totals / max(totals.sum(), 1)
            for totals in (counts, counts * np.arange(len(counts)))
        )
    )
    target_buckets = _BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = (
        np.maximum(share * target_buckets, counts / get_sort_range_rows(spark)).astype(
            int
        )
        + 1
    ).tolist()
    bucket = F.pmod(
        F.xxhash64("doc_id", "start"),
        F.get(literal_array(n_buckets, "long"), F.col("length").cast("int")),
    )
    bucketed = pieces.withColumn("lot", bucket)
    keys = ["length", "lot"]
    rank_offset = F.sum("n_pieces").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("n_pieces")
    bucket_offsets = checkpoint_and_measure(
        count_by(bucketed, keys, "n_pieces").select(*keys, rank_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*pieces.columns)) - 1
    )
    return lookup_join(
        bucketed, bucket_offsets, keys, spread_by=["doc_id", "start"]
    ).withColumn("rank", F.col("before") + rank_in_bucket)
