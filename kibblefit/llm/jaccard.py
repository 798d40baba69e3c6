"""Exact Jaccard similarity self-join of word-shingle sets, using size-banded tiles and hashed bitmaps.

Every filter is lossless:

1. Prefix filter: similar sets share several shingles in their prefixes (their rarest shingles). Sets that share a
   prefix shingle join the block of the first such set, so near duplicates are grouped in a few blocks rather than
   once per shingle. One shared shingle is enough, so each set can skip a few and avoid blocks it matches by chance.
2. Length filter: similar sets have similar sizes, so a block is split into tiles of two adjacent size bands.
3. Bitmap filter: each shingle flips one hashed bit of its set's bitmap. Two sets differ in at least as many shingles
   as their bitmaps differ in bits, which gives an upper bound on their overlap (Sandes et al., "Bitmap filter", 2020).

Only sets in a surviving candidate pair are read again and intersected, as sorted arrays of 63-bit shingle codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kibblefit.llm.batches import (
    Batches,
    Columns,
    clean_text,
    get_items_and_offsets,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
    iter_text_blocks,
)
from kibblefit.llm.corpus import (
    ROW_KEY,
    doc_id,
    filter_kept_documents,
    stored,
    text_key,
)
from kibblefit.llm.linking import (
    LINKS_SCHEMA,
    MEMBER_COLUMNS,
    TILE_KEY,
    TileLinkAccumulator,
    find_spanning_links,
    assign_duplicate_groups,
    replicate_into_tiles,
    map_tiles,
    select_representatives,
    get_tile_pairs,
    with_components,
)
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure

_BAND_KEY = ("block", "band")
_CANDIDATE_COLUMNS = (*_BAND_KEY, *TILE_KEY, *MEMBER_COLUMNS, *ROW_KEY)

_HASH_BITS = 57
_MAX_RANKED_LENGTH = 63
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_MAX_FREQUENT_SHINGLES = 500_000
_SHINGLE_COUNT_BATCH_SIZE = 3_000_000
_MIN_FREQUENT_COUNT = 3
_SHINGLES_PER_PART = 500_000
_SHINGLES_PER_SPARE = 100


def find_jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    part_rows: int = 256,
) -> DataFrame:
    """Return one row per input row with doc_id, n_shingles, component_id, n_links, kept and text_key.

    A text's shingles are its distinct sequences of ``words`` words, after lowercasing A-Z and splitting on ASCII
    whitespace. A shorter text is a single shingle, and a text with no words (or null) has none and is never linked.
    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id``
    is the smallest doc_id in the connected component, and one row with that id is kept. Every row counts as a
    document, so duplicate rows link to each other. ``component_id`` is null only if every id in the component is
    null. Empty input gives an empty result.

    Counting links is quadratic in the size of a near-duplicate group. If ``count_links`` is false, sets that are
    already connected are not compared, and ``n_links`` is omitted. ``part_rows`` limits the rows per side of a tile
    and does not affect the result.
    """
    similarity = Fraction(str(threshold)).limit_denominator(10**6)
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    texts = docs.select(doc_id(), text_key(), clean_text("text").alias("text"))
    grouped_sketches = assign_duplicate_groups(
        _build_sketches(texts, words, similarity), "doc_id"
    )
    row_weight = F.greatest(
        F.lit(1 / part_rows),
        F.least(F.col("n_shingles") / _SHINGLES_PER_PART, F.lit(1)),
    )
    banded_sketches = _assign_size_bands(
        _with_blocking_keys(select_representatives(grouped_sketches)), similarity
    )
    find_links = partial(
        _find_tile_links,
        texts=texts,
        words=words,
        similarity=similarity,
        count_links=count_links,
    )
    if count_links:
        # Sets replicated from the band above are compared in that band; sets with the same first block, in that block.
        compared_in = F.coalesce(
            F.get("earlier_blocks", 0), F.when(~F.col("at_home"), -1)
        )
        components = with_components(
            grouped_sketches,
            find_links(
                replicate_into_tiles(
                    banded_sketches, _BAND_KEY, row_weight, compared_in
                )
            ),
        )
    else:
        components = with_components(
            grouped_sketches,
            find_spanning_links(banded_sketches, _BAND_KEY, row_weight, find_links),
        )
    return components.select(
        "doc_id",
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
        "kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id per :func:`find_jaccard_components` component, preserving all columns."""
    return filter_kept_documents(
        docs, find_jaccard_components(docs, words, threshold, count_links=False)
    )


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle codes. Longer shingles, which tend to be rarer, get lower codes."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], n_words - 1), len(words.distinct)
    )
    word_hashes = np.append(words.hashes(), np.uint64(0))[codes]
    word_lengths = np.append(words.lengths(), 0).astype(np.int32)[codes]
    n_starts = len(codes) - n_words + 1
    hashes = np.zeros(n_starts, np.uint64)
    n_bytes = np.zeros(n_starts, np.int64)
    for shift in range(n_words):
        hashes += word_hashes[shift : shift + n_starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
        n_bytes += word_lengths[shift : shift + n_starts]
    length_rank = np.maximum(_MAX_RANKED_LENGTH - n_bytes, 0)
    shingles = length_rank << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )

    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (n_words - 1)
    ends = starts + np.maximum(lengths - n_words + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def bitmap_of(shingles: np.ndarray) -> np.ndarray:
    """Build a power-of-two-sized bitmap with 2-4 bits per shingle. XORing its halves gives the next smaller bitmap."""
    n_bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits).astype(np.uint8) & 1
    ).view(np.int64)


def prefix_sizes(n_shingles: int, similarity: Fraction) -> tuple[int, int]:
    """Return how many of a set's rarest shingles to index, and how many of those (any of them) it may skip.

    A prefix one longer than the number of shingles a similar set can lack guarantees that two similar sets share a
    prefix shingle. Adding two shingles per spare ensures they share more than both sets together can skip.
    """
    min_overlap = -(-n_shingles * similarity.numerator // similarity.denominator)
    n_spare = min(1 + min_overlap // _SHINGLES_PER_SPARE, max(min_overlap - 1, 0) // 2)
    return n_shingles - min_overlap + 1 + 2 * n_spare, n_spare


def _build_sketches(texts: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Compute each set's size, digest, bitmap, ``n_spare`` and prefix shingles, split into ``rare`` and ``frequent``."""
    frequency_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, words)
    )

    def select_prefix(shingles: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        frequent, log_counts = frequency_broadcast.value
        prefix_length, n_spare = prefix_sizes(len(shingles), similarity)
        indices = np.searchsorted(frequent[:-1], shingles)
        shingle_log_counts = log_counts[indices] * (frequent[indices] == shingles)
        prefix = shingles[np.argsort(shingle_log_counts, kind="stable")[:prefix_length]]
        n_rare = len(shingles) - np.count_nonzero(shingle_log_counts)
        return n_spare, prefix[:n_rare], prefix[n_rare:]

    def sketch_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            sets = shingle_sets(block["text"], words)
            digests = [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            sizes_and_bitmaps = ([*map(func, sets)] for func in (len, bitmap_of))
            yield block["doc_id"], block["text_key"], digests, *sizes_and_bitmaps, *zip(
                *map(select_prefix, sets)
            )

    schema = (
        "doc_id long, text_key long, digest binary, n_shingles long, bitmap array<long>, "
        "n_spare long, rare array<long>, frequent array<long>"
    )
    return map_batches(texts, sketch_partition, schema)


def _find_frequent_shingles(
    texts: DataFrame, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus's most frequent shingles, sorted and sentinel-terminated, and the integer log2 of their counts.

    These rank last in every set, which keeps boilerplate from forming blocks. Any ordering gives the same links.
    """

    def count_frequent(sets: list[np.ndarray]) -> Columns:
        all_shingles = np.concatenate([np.empty(0, np.int64), *sets])
        lag = _MIN_FREQUENT_COUNT - 1
        all_shingles.sort()
        shingles, counts = np.unique(
            all_shingles[lag:][all_shingles[lag:] == all_shingles[:-lag]],
            return_counts=True,
        )
        return shingles, counts + lag

    def count_partition(batches: Batches) -> Iterator[Columns]:
        pending: list[np.ndarray] = []
        for block in iter_text_blocks(batches):
            pending.append(np.concatenate(shingle_sets(block["text"], words)))
            if sum(map(len, pending)) >= _SHINGLE_COUNT_BATCH_SIZE:
                yield count_frequent(pending)
                pending = []
        yield count_frequent(pending)

    counts = map_batches(texts.select("text"), count_partition, "shingle long, n long")
    counts = checkpoint_and_measure(
        counts.groupBy("shingle").agg(F.sum("n").alias("n")), total=F.sum("n")
    )
    top_shingles = counts.rows.filter(
        F.col("n") > (counts.figures["total"] or 0) / _MAX_FREQUENT_SHINGLES
    ).toArrow()
    shingles, frequencies = (
        column.to_numpy() for column in top_shingles.sort_by("shingle").columns
    )
    return np.append(shingles, -1), np.append(np.log2(frequencies), 0).astype(np.uint8)


def _with_blocking_keys(sketches: DataFrame) -> DataFrame:
    """Keep the sets that share more prefix shingles than they may skip, and add their sorted ``blocks``.

    Each set uses its ``n_spare`` allowance to skip the blocks it shares the fewest shingles with. These are mostly
    coincidental phrase matches, which become more common as the corpus grows.
    """
    shared_counts = count_by(
        _find_shared_postings(sketches), ["member", "block"], "n_shared"
    )
    # Start each set's running total at -n_spare by adding a row with a negative count.
    skip_allowances = sketches.select(
        "member", F.lit(None).alias("block"), F.negate("n_spare").alias("n_shared")
    )
    exceeds_allowance = (
        F.sum("n_shared").over(
            Window.partitionBy("member").orderBy("n_shared", "block")
        )
        > 0
    )
    required_blocks = (
        shared_counts.unionByName(skip_allowances)
        .withColumn("is_needed", exceeds_allowance)
        .filter("is_needed")
    )
    blocks = required_blocks.groupBy("member").agg(
        F.sort_array(F.collect_list("block")).alias("blocks")
    )
    return stored(
        sketches.select(*MEMBER_COLUMNS, *ROW_KEY, "n_shingles", "bitmap").join(
            blocks, "member"
        ),
        "blocks",
    )


def _find_shared_postings(sketches: DataFrame) -> DataFrame:
    """Return (member, block) for each prefix shingle that also appears in another set's prefix.

    Each rare shingle occurs in few sets, so a single shuffle groups them. A frequent shingle may occur in every set
    and cause skew, but the number of frequent shingles is bounded, so their blocks come from a lookup join.
    """
    rare, frequent = (
        sketches.select("member", F.explode(column).alias("shingle"))
        for column in ("rare", "frequent")
    )
    # Fix the partition count to prevent size-based coalescing: sorting rows this narrow takes several times their size.
    rare = rare.repartition(
        int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shingle"
    )
    shingle_window = Window.partitionBy("shingle")
    rare = rare.withColumns(
        {
            "block": F.min("member").over(shingle_window),
            "n_sets": F.count("*").over(shingle_window),
        }
    )

    shingle_blocks = frequent.groupBy("shingle").agg(
        F.min("member").alias("block"), F.count("*").alias("n_sets")
    )
    shared = checkpoint_and_measure(shingle_blocks.filter(F.col("n_sets") > 1))
    frequent = lookup_join(
        frequent, shared, ["shingle"], spread_by=["member"], key_counts=shared.rows
    )
    return (
        rare.filter(F.col("n_sets") > 1).unionByName(frequent).select("member", "block")
    )


def _assign_size_bands(sketches: DataFrame, similarity: Fraction) -> DataFrame:
    """Emit two rows per set and block: one in the set's own size band (``at_home``) and one in the band below."""
    primary_band = F.floor(F.log("n_shingles") / (1e-3 - math.log(similarity)))
    exploded = sketches.select("*", F.posexplode("blocks").alias("n_earlier", "block"))
    exploded = exploded.withColumn(
        "band", F.explode(F.array(primary_band, primary_band - 1))
    )
    new_columns = {
        "at_home": F.col("band") == primary_band,
        "earlier_blocks": F.slice("blocks", 1, F.col("n_earlier")),
    }
    return exploded.withColumns(new_columns).drop("blocks", "n_earlier")


def _find_tile_links(
    tiles: DataFrame,
    texts: DataFrame,
    words: int,
    similarity: Fraction,
    count_links: bool,
) -> DataFrame:
    """Prune each tile's pairs by overlap bound, join the candidates to their texts, and verify by set intersection."""
    schema = (
        ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
        + ", place int, partners binary"
    )
    candidates = checkpoint_and_measure(
        map_tiles(
            tiles,
            _BAND_KEY,
            partial(_filter_by_overlap_bound, similarity=similarity),
            schema,
        )
    ).rows
    candidate_keys = checkpoint_and_measure(candidates.select(*ROW_KEY).distinct())
    candidate_texts = lookup_join(
        texts, candidate_keys, ROW_KEY, spread_by=ROW_KEY, match_nulls=True
    ).distinct()
    candidates = lookup_join(
        candidates,
        candidate_texts,
        ROW_KEY,
        spread_by=[*_BAND_KEY, *TILE_KEY],
        match_nulls=True,
    )
    verify_pairs = partial(
        _verify_candidate_pairs,
        words=words,
        similarity=similarity,
        count_links=count_links,
    )
    return map_tiles(candidates, _BAND_KEY, verify_pairs, LINKS_SCHEMA)


def _is_similar(
    overlap: np.ndarray, size_sums: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return (
        overlap * similarity.denominator >= (size_sums - overlap) * similarity.numerator
    )


def _filter_by_overlap_bound(
    tile: pa.RecordBatch, similarity: Fraction
) -> Columns | None:
    """Return the rows in pairs that pass the bitmap filter, each with a bitmask of its partners indexed by ``place``."""
    in_primary_band = tile["at_home"].to_numpy(zero_copy_only=False)
    sizes = tile["n_shingles"].to_numpy()
    if not in_primary_band.any():
        return None
    left, right, is_pair = get_tile_pairs(tile)
    bits, offsets = get_items_and_offsets(tile["bitmap"])
    width = np.diff(offsets).min()
    bitmaps = np.bitwise_xor.reduceat(
        bits.view(np.uint64).reshape(-1, width), offsets[:-1] // width
    )
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for row, pair_mask in zip(
        left, is_pair & (in_primary_band[left, None] | in_primary_band[right])
    ):
        other_rows = right[pair_mask]
        size_sums = sizes[row] + sizes[other_rows]
        hamming_distance = np.bitwise_count(bitmaps[other_rows] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming_distance) // 2,
            np.minimum(sizes[row], sizes[other_rows]),
        )
        is_candidate[row, other_rows] = _is_similar(max_overlap, size_sums, similarity)

    # Deduplicate pairs: compare each only in the first block that contains both sets.
    earlier_blocks, offsets = get_items_and_offsets(tile["earlier_blocks"])
    order = np.argsort(earlier_blocks)
    for rows in np.split(
        offsets_to_parent_indices(offsets)[order],
        np.flatnonzero(run_start_mask(earlier_blocks[order])),
    ):
        if len(rows) > 1:
            is_candidate[np.ix_(rows, rows)] = False
    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    if not len(candidate_rows):
        return None
    partner_masks = [
        bits.tobytes()
        for bits in np.packbits(
            is_candidate[np.ix_(candidate_rows, candidate_rows)], axis=1
        )
    ]
    return (
        *tile.select(_CANDIDATE_COLUMNS).take(candidate_rows).columns,
        np.arange(len(candidate_rows)),
        partner_masks,
    )


def _verify_candidate_pairs(
    tile: pa.RecordBatch, words: int, similarity: Fraction, count_links: bool
) -> Columns:
    tile = tile.sort_by("place")
    sets = [
        shingles
        for block in iter_text_blocks([tile])
        for shingles in shingle_sets(block["text"], words)
    ]
    sizes = np.array([*map(len, sets)])
    links = TileLinkAccumulator(tile)
    for row, (row_shingles, partner_mask) in enumerate(
        zip(sets, tile["partners"].to_pylist())
    ):
        other_rows = np.flatnonzero(
            np.unpackbits(np.frombuffer(partner_mask, np.uint8))
        )
        other_rows = (
            other_rows if count_links else links.not_connected_to(row, other_rows)
        )
        if len(other_rows):
            other_shingles = np.concatenate(
                [sets[other] for other in other_rows.tolist()]
            )
            is_shared = (
                row_shingles[np.searchsorted(row_shingles[:-1], other_shingles)]
                == other_shingles
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
            )
            links.add(
                row,
                other_rows[
                    _is_similar(overlap, sizes[row] + sizes[other_rows], similarity)
                ],
            )
    return links.columns()
