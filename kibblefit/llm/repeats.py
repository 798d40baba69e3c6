"""Exact substring deduplication: remove all long repeated strings in a corpus using merged Burrows-Wheeler transforms.

No single task can index the corpus, so suffixes are partitioned by anchor (see :mod:`kibblefit.llm.anchors`), which
co-locates all occurrences of a string in one task. Anchors are counted first: a segment with a unique anchor cannot
contain a repeat and is never shuffled. Each task builds the BWTs of small shards of its segments, merges them, and
derives the repeated intervals from the common prefixes (see :mod:`kibblefit.llm.bwt`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.anchors import MIN_WIDTH, split_anchored_segments
from kibblefit.llm.batches import (
    BLOCK_BYTES,
    Batches,
    Columns,
    iter_bounded_slices,
    get_bytes_and_offsets,
    get_items_and_offsets,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
    align_batches_to_groups,
)
from kibblefit.llm.bwt import find_repeat_starts
from kibblefit.llm.corpus import doc_id, stored
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure

_MERGE_BATCH_BYTES = 384 * 1024


def remove_repeats(
    docs: DataFrame, length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Return doc_id, n_bytes, ``removed`` (maximal byte ranges) and the ``kept`` bytes for each row of ``docs``.

    A UTF-8 byte is removed if it is covered by a substring of ``length`` bytes that also occurs at another position,
    in the same document or another. All occurrences are removed, including overlapping ones, and substrings never
    cross documents. Removal is byte-level, so ``kept`` may not be valid UTF-8. A null text is treated as empty, and
    a text shorter than ``length`` is unchanged. Every row is a separate document regardless of its id, so duplicate
    rows count as repeats of each other. An empty table gives an empty result.

    Skewed anchors with more than ``max_group`` segments are split further; this threshold does not affect the result.
    """
    if length < MIN_WIDTH:
        raise ValueError(f"repeats must be at least {MIN_WIDTH} bytes long")
    texts = docs.select(
        doc_id(), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    widths = (max(length // 3, MIN_WIDTH), length)
    spans = _find_repeated_spans(
        texts.withColumn("start", F.lit(0)), length, widths, max_group
    )
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("doc_id", "start", "end")).alias("spans")
    )
    doc_spans = F.filter(
        "spans", lambda span: span["doc_id"].eqNullSafe(F.col("doc_id"))
    )
    with_spans = (
        texts.withColumn("start", F.lit(0))
        .join(spans_by_key, "key", "left")
        .withColumn("spans", doc_spans)
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(with_spans, _remove_spans, schema)


def _find_repeated_spans(
    chunks: DataFrame, length: int, widths: Sequence[int], max_group: int
) -> DataFrame:
    """Return ranges (key, doc_id, start, end) that cover the repeats in ``chunks`` (key, doc_id, start, text).

    For a skewed anchor, identical segments are counted rather than sent to one task, and the distinct segments are
    re-anchored on wider substrings. At the full length, an anchor has only a few distinct segments.
    """
    width, *remaining_widths = widths
    occurrences = _anchor_occurrences(chunks, length, width)
    n_segments = F.col("n_segments")
    shared_anchors = checkpoint_and_measure(
        count_by(occurrences, ["anchor"], "n_segments").filter(n_segments > 1),
        most=F.max(n_segments),
    )
    candidates = lookup_join(
        occurrences,
        shared_anchors,
        ["anchor"],
        spread_by=["key"],
        key_counts=shared_anchors.rows,
    )
    with_anchors = chunks.join(
        _group_anchors_by_document(candidates.filter(n_segments <= max_group)), "key"
    )
    spans = _find_spans_by_bwt_merge(
        _extract_segments(with_anchors, length, width), length
    )
    if (shared_anchors.figures["most"] or 0) <= max_group:
        return spans

    skewed_anchors = checkpoint_and_measure(
        _group_anchors_by_document(candidates.filter(n_segments > max_group))
    )
    with_anchors = lookup_join(chunks, skewed_anchors, ["key"], spread_by=["start"])
    skewed_segments = stored(_extract_segments(with_anchors, length, width), "crowded")
    first_occurrence = F.min(F.struct("key", "doc_id", "start", "anchor")).alias(
        "first"
    )
    distinct_segments = stored(
        skewed_segments.groupBy("text").agg(
            first_occurrence, F.count("*").alias("copies")
        ),
        "variants",
    )
    duplicate_counts = checkpoint_and_measure(
        distinct_segments.filter(F.col("copies") > 1).select("text", "copies")
    )
    duplicates = lookup_join(
        skewed_segments,
        duplicate_counts,
        ["text"],
        spread_by=["key", "start"],
        key_counts=duplicate_counts.rows,
    )
    duplicate_spans = duplicates.select(
        "key", "doc_id", "start", (F.col("start") + F.length("text")).alias("end")
    )
    distinct_segments = distinct_segments.select("first.*", "text")
    remaining_spans = (
        _find_repeated_spans(distinct_segments, length, remaining_widths, max_group)
        if remaining_widths
        else _find_spans_by_bwt_merge(distinct_segments, length)
    )
    return spans.unionByName(duplicate_spans).unionByName(remaining_spans)


def _anchor_occurrences(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Return one (anchor, key) row per segment, or two if the segment could contain an internal repeat."""

    def emit_anchors(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            segments = split_anchored_segments(block["text"], length, width)
            n_occurrences = segments.recurs + 1
            yield np.repeat(segments.anchor, n_occurrences), block["key"].take(
                np.repeat(segments.text, n_occurrences)
            )

    return map_batches(
        chunks.select("key", "text"), emit_anchors, "anchor long, key long"
    )


def _group_anchors_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def _extract_segments(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Return the segments, including their bytes, whose anchor appears in the ``anchors`` column of ``chunks``."""

    def emit_segments(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            data, offsets = get_bytes_and_offsets(block["text"])
            data, segments = data.tobytes(), split_anchored_segments(
                block["text"], length, width
            )
            selected = np.flatnonzero(
                np.isin(segments.anchor, get_items_and_offsets(block["anchors"])[0])
            )
            for batch_slice in iter_bounded_slices(
                lengths_to_offsets((segments.end - segments.start)[selected]),
                BLOCK_BYTES,
            ):
                anchor, row, start, end, _ = (
                    column[selected[batch_slice]] for column in segments
                )
                segment_bytes = [
                    data[lo:hi] for lo, hi in zip(start.tolist(), end.tolist())
                ]
                start_in_doc = block["start"].to_numpy()[row] + start - offsets[row]
                yield anchor, block["key"].take(row), block["doc_id"].take(
                    row
                ), start_in_doc, segment_bytes

    schema = "anchor long, key long, doc_id long, start int, text binary"
    return map_batches(chunks, emit_segments, schema)


def _find_spans_by_bwt_merge(segments: DataFrame, length: int) -> DataFrame:
    """Find the repeated ranges in ``segments``, running one BWT merge per small batch of complete anchor groups."""

    def merge_partition(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, ["anchor"]):
            group_offsets = np.append(
                np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
            )
            for groups in iter_bounded_slices(
                get_bytes_and_offsets(batch["text"])[1][group_offsets],
                _MERGE_BATCH_BYTES,
            ):
                yield _find_segment_repeats(
                    batch[group_offsets[groups.start] : group_offsets[groups.stop]],
                    length,
                )

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        partitioned, merge_partition, "key long, doc_id long, start int, end int"
    )


def _find_segment_repeats(segments: pa.RecordBatch, length: int) -> Columns:
    """Find repeated ranges, indexing each distinct segment once with its count and copying its ranges to duplicates."""
    encoded = segments["text"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = get_bytes_and_offsets(encoded.dictionary)[1]
    is_repeat_start = find_repeat_starts(encoded.dictionary, np.bincount(codes), length)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    n_runs = np.diff(run_offsets)[codes]
    row = np.repeat(np.arange(len(segments)), n_runs)
    run = concat_ranges(run_offsets[codes], n_runs)
    shift = (segments["start"].to_numpy() - offsets[codes])[row]
    return (
        segments["key"].take(row),
        segments["doc_id"].take(row),
        run_starts[run] + shift,
        run_ends[run] + length - 1 + shift,
    )


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        (data, offsets), spans = get_bytes_and_offsets(block["text"]), block["spans"]
        row = np.repeat(
            np.arange(len(block)), spans.value_lengths().fill_null(0).to_numpy()
        )
        # Pad by one position between texts so that ranges from adjacent texts are never merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            np.sort(spans.flatten().field(name).to_numpy() + padded_offsets[row])
            for name in ("start", "end")
        )
        is_range_start = starts > np.append(-1, ends)[:-1]
        row, starts, ends = (
            row[is_range_start],
            starts[is_range_start],
            ends[np.roll(is_range_start, -1)],
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts - row, ends - row]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        buffers = [
            None,
            pa.py_buffer(offsets - lengths_to_offsets(ends - starts)[span_offsets]),
            pa.py_buffer(kept_bytes),
        ]
        removed_spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[row], ends - padded_offsets[row]], ["start", "end"]
        )
        yield (
            block["doc_id"],
            np.diff(offsets),
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed_spans),
            pa.Array.from_buffers(pa.large_binary(), len(block), buffers),
        )
