"""Minimizer-based text segmentation: identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer, the smallest hash among its fixed-width substrings, so it depends only on
the window's bytes. Adjacent windows usually share an anchor, and a run of such windows forms one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kibblefit.llm.batches import get_bytes_and_offsets, run_start_mask

MIN_WIDTH = 8

_WINDOWS_PER_BATCH = 32 * 1024
_WINDOWS_PER_PERIODIC_SEGMENT = 256
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Segments(NamedTuple):
    """Byte ranges in the concatenated texts. ``recurs`` flags segments that contain their anchor more than once."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    recurs: np.ndarray


def split_anchored_segments(
    texts: pa.Array, window_size: int, anchor_width: int
) -> Segments:
    """Split texts into bounded-size segments, assigning each window of ``window_size`` bytes to exactly one."""
    data, offsets = get_bytes_and_offsets(texts)
    # Start offsets of each text's first window and of the first window that would extend past its end.
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    segment_batches = [np.empty((4, 0), np.int64)]
    for base in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        batch = data[base : base + _WINDOWS_PER_BATCH + window_size - 1]
        in_batch = slice(
            *np.searchsorted(boundaries, [base, base + len(batch) - window_size + 1])
        )
        anchor, start, end, recurs = _compute_segments(
            batch, boundaries[in_batch] - base, window_size, anchor_width
        )
        segment_batches.append(np.array([anchor, start + base, end + base, recurs]))
    anchor, start, end, recurs = np.concatenate(segment_batches, axis=1)
    text_index = np.searchsorted(offsets, start, "right") - 1
    within_text = end <= offsets[text_index + 1]
    return Segments(
        *(column[within_text] for column in (anchor, text_index, start, end, recurs))
    )


def _compute_segments(
    data: np.ndarray, boundaries: np.ndarray, window_size: int, anchor_width: int
) -> tuple[np.ndarray, ...]:
    hashes = _substring_hashes(data, anchor_width)
    index_mask = np.uint64((1 << len(data).bit_length()) - 1)
    minimizers = _sliding_minimum(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64),
        window_size - anchor_width + 1,
    )
    is_boundary = np.zeros(len(minimizers), bool)
    is_boundary[boundaries] = True
    starts = np.flatnonzero(run_start_mask(minimizers) | is_boundary)
    anchors = hashes[minimizers[starts] & index_mask].view(np.int64)

    # In periodic text the same anchor repeats every few bytes; merge those runs, up to a size limit.
    is_group_start = run_start_mask(anchors) | is_boundary[starts]
    offset_in_group = starts - np.maximum.accumulate(starts * is_group_start)
    first_runs = np.flatnonzero(
        is_group_start
        | run_start_mask(offset_in_group // _WINDOWS_PER_PERIODIC_SEGMENT)
    )
    ends = np.append(starts[first_runs[1:]], len(minimizers)) + window_size - 1
    return (
        anchors[first_runs],
        starts[first_runs],
        ends,
        np.diff(first_runs, append=len(starts)) > 1,
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = np.ndarray(len(data) - MIN_WIDTH + 1, "<u8", data, strides=(1,)) * _GOLDEN
    current_width = MIN_WIDTH
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes ^= hashes >> _HALF
        hashes = hashes[:-step] * _ODD + hashes[step:]
        current_width += step
    return (hashes ^ hashes >> _HALF) * _GOLDEN


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
