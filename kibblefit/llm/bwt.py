"""Burrows-Wheeler transforms (BWTs) of string shards, merged by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014): after pass ``h``
the rows of all shards are interleaved by their first ``h`` symbols, and a stable sort by BWT symbol extends that to
``h + 1``. As Egidi and Manzini observed ("Lightweight BWT and LCP merging via the Gap algorithm", 2017), the pass
that first separates two adjacent rows gives the length of their longest common prefix (LCP), and resolved rows can
be skipped in later passes. Suffixes of different shards are never compared or sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kibblefit.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Symbol 0 is padding after a shard's text, 1 terminates a string, and byte values start at 2.
END_SYMBOL = 1
_SYMBOL_BITS = 9
_SHARD_BYTES = 48 * 1024


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    bwt: np.ndarray
    suffixes: np.ndarray


class MergedShards(NamedTuple):
    """``places`` maps each row of the concatenated shards to its merged row; ``lcp`` is indexed by merged row.

    Rows that are still tied at the merge depth all map to the first row of their group.
    """

    places: np.ndarray
    lcp: np.ndarray


def find_repeat_starts(
    strings: pa.Array, counts: np.ndarray, length: int, shard_bytes: int = _SHARD_BYTES
) -> np.ndarray:
    """Return a mask of the bytes in ``strings`` that start a ``length``-byte substring occurring at least twice.

    String ``i`` represents ``counts[i]`` identical strings. The occurrences of a substring form one interval of
    merged rows, bounded by LCP values below ``length``.
    """
    offsets = get_bytes_and_offsets(strings)[1]
    n_shards = min(len(strings), max(2, -(-int(offsets[-1]) // shard_bytes)))
    # Shard round-robin: similar strings are adjacent in the input, and a shard without long repeats sorts faster.
    shard_indices = [
        np.arange(first, len(strings), n_shards) for first in range(n_shards)
    ]
    shards = [transform(strings.take(indices)) for indices in shard_indices]
    merged = merge([shard.bwt for shard in shards], length)

    shard_offsets = lengths_to_offsets([len(shard.bwt) for shard in shards])
    interval_ids = np.empty(shard_offsets[-1], np.int64)
    positions = np.concatenate(
        [shard.suffixes + offset for shard, offset in zip(shards, shard_offsets)]
    )
    interval_ids[positions] = np.cumsum(merged.lcp < length)[merged.places]
    string_order = np.concatenate(shard_indices)
    sizes = np.diff(offsets)[string_order]
    n_starts = np.maximum(sizes - length + 1, 0)
    interval_ids = interval_ids[
        concat_ranges(lengths_to_offsets(sizes + 1)[:-1], n_starts)
    ]
    occurrences = np.bincount(interval_ids, np.repeat(counts[string_order], n_starts))
    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[concat_ranges(offsets[string_order], n_starts)] = (
        occurrences[interval_ids] > 1
    )
    return is_repeated


def transform(strings: pa.Array) -> Shard:
    """Build the BWT and suffix array, ending each string with :data:`END_SYMBOL`. Limited to about 2M symbols."""
    data, offsets = get_bytes_and_offsets(strings)
    symbols = np.insert(data + np.uint16(END_SYMBOL + 1), offsets[1:], END_SYMBOL)
    suffixes = _suffix_array(symbols)
    return Shard(symbols[suffixes - 1], suffixes)


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedShards:
    """Interleave the rows of the shards by their first ``depth`` symbols, using only their BWTs.

    A block is a run of merged rows that are still tied. When a block splits, its first sub-block keeps its position
    and the others move. In the next pass, only rows that extend a moved row by one symbol (via the LF mapping) can
    leave their block: they move to its end, in the order of the rows they extend. String terminators never tie.
    """
    bwt = np.concatenate(bwts)
    lf_mapping = np.empty(len(bwt), np.int64)
    first_symbol = np.empty_like(bwt)
    for shard, offset in zip(bwts, lengths_to_offsets([len(shard) for shard in bwts])):
        symbol_order = np.argsort(shard, kind="stable")
        lf_mapping[offset + symbol_order] = np.arange(offset, offset + len(shard))
        first_symbol[offset : offset + len(shard)] = shard[symbol_order]

    moved_rows = np.argsort(first_symbol, kind="stable")
    first_symbol = first_symbol[moved_rows]
    starts = np.flatnonzero(
        run_start_mask(first_symbol) | (first_symbol == END_SYMBOL)
    ).astype(np.int32)
    sizes = np.diff(starts, append=len(bwt))
    positions = np.empty(len(bwt), np.int32)
    block_end = np.empty(len(bwt), np.int32)
    lcp = np.full(len(bwt), depth, np.int32)
    lcp[starts], block_end[starts] = 0, starts + sizes
    positions[moved_rows] = new_positions = np.repeat(starts, sizes)

    for prefix_length in range(1, depth):
        symbols = bwt[moved_rows]
        symbol_order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == END_SYMBOL) :
        ]
        if not len(symbol_order):
            break
        rows = lf_mapping[moved_rows[symbol_order]]
        starts, sizes, is_new = _split_blocks(
            positions[rows], new_positions[symbol_order], block_end
        )
        moved_rows = rows[np.repeat(is_new, sizes)]
        starts = starts[is_new]
        sizes = sizes[is_new]
        lcp[starts] = prefix_length
        positions[moved_rows] = new_positions = np.repeat(starts, sizes)
    return MergedShards(positions, lcp)


def _split_blocks(
    blocks: np.ndarray, keys: np.ndarray, block_end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each run of equal (block, key) into a sub-block at the end of its block, updating ``block_end`` in place.

    Returns each sub-block's start and size, and whether its start differs from that of its parent block.
    """
    boundaries = np.append(
        np.flatnonzero(run_start_mask(blocks) | run_start_mask(keys)), len(blocks)
    ).astype(np.int32)
    run_starts = boundaries[:-1]
    sizes = boundaries[1:] - boundaries[:-1]
    parent_blocks = blocks[run_starts]
    is_first = run_start_mask(parent_blocks)
    first_runs = np.flatnonzero(is_first)
    next_block = np.append(run_starts[first_runs[1:]], boundaries[-1])
    starts = (block_end[parent_blocks[first_runs]] - next_block)[
        np.cumsum(is_first) - 1
    ] + run_starts
    block_end[parent_blocks[first_runs]] = starts[first_runs]
    block_end[starts] = starts + sizes
    return starts, sizes, starts != parent_blocks


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling over tied suffixes, packing each with its sort key into one integer."""
    n, bits = len(symbols), len(symbols).bit_length()
    if 3 * bits > 63:
        raise ValueError(f"a shard of {n} symbols is too long")
    depth = (63 - bits) // _SYMBOL_BITS
    padded = np.append(symbols, np.zeros(depth, np.int64))
    key = np.zeros(n, np.int64)
    for shift in range(depth):
        key = key << _SYMBOL_BITS | padded[shift : shift + n]
    order = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int64)
    rows = suffixes = np.arange(n)
    while len(rows):
        packed = np.sort(key << bits | suffixes)
        order[rows] = suffixes = packed & ((1 << bits) - 1)
        is_run_start = run_start_mask(packed >> bits)
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        key = rank[suffixes] << bits | rank[suffixes + depth]
        depth *= 2
    return order
