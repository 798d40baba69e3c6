"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots, in order, and added to each pivot's inverted list. Similar vectors
have nearly the same nearest pivots, so pairs that share a list and enough pivots become candidates, which are then
verified by cosine similarity (Tellez et al., "Succinct nearest neighbor search", 2013). The index misses about 1% of
links at a similarity of exactly 0.95 and fewer above that, but it produces no false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import (
    Batches,
    Columns,
    get_items_and_offsets,
    map_batches,
    offsets_to_parent_indices,
    concat_ranges,
)
from kibblefit.llm.corpus import lowest, uniform
from kibblefit.llm.linking import (
    LINKS_SCHEMA,
    MEMBER_COLUMNS,
    TileLinkAccumulator,
    assign_duplicate_groups,
    replicate_into_tiles,
    map_tiles,
    select_representatives,
    get_tile_pairs,
    with_components,
)
from kibblefit.operators.blocks import matrix_to_list_array
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure

_INVERTED_LIST_KEY = ("dimension", "pivot", "second_pivot")
_MIN_SHARED_PIVOTS = 2
_MIN_PIVOTS = 64
_MEAN_LIST_ROWS = 256
_MAX_PIVOT_ELEMENTS = 4_000_000
_ELEMENTS_PER_BLOCK = 2_000_000


def find_near_vector_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    nearest: int = 8,
    max_pivots: int = 16_384,
    part_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of ``embeddings`` (vec_id, embedding).

    Candidate pairs from the index are linked if their double-precision cosine similarity is at least ``threshold``.
    Identical vectors are always linked. ``component_id`` is the smallest vec_id in the connected component, and all
    rows with that vec_id are kept. Null, empty and zero vectors, vectors with null or non-finite elements, and pairs
    with different dimensions are never linked. Duplicate rows count separately and link to each other. A null id is
    used as ``component_id`` only if the component has no other id. Empty input yields an empty result.

    Each vector is indexed by its ``nearest`` pivots; increase this for thresholds below 0.9. Pivots come from a
    sample that grows with the input, up to ``max_pivots`` vectors. ``part_rows`` does not affect the result.
    """
    embedding = F.col("embedding")
    digest = F.when(
        _is_valid_embedding(),
        F.concat_ws(
            " ", F.xxhash64(embedding), F.xxhash64(F.size(embedding), embedding)
        ),
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"), embedding, digest.alias("digest")
    )
    grouped_df = assign_duplicate_groups(df, "vec_id")
    vectors = select_representatives(grouped_df).select(*MEMBER_COLUMNS, embedding)

    pivots = choose_pivots(vectors, threshold, nearest, max_pivots, seed)
    nearest = min(nearest, len(pivots))
    min_shared = min(_MIN_SHARED_PIVOTS, nearest)
    postings = _build_inverted_lists(
        checkpoint_and_measure(_with_permutations(vectors, pivots, nearest)).rows,
        min_shared,
        part_rows,
    )
    min_other_pivot = F.array_min(F.array_remove("permutation", F.col("pivot")))
    earlier_list = F.when(
        min_other_pivot < F.greatest("pivot", "second_pivot"), min_other_pivot
    )
    tiles = replicate_into_tiles(
        postings, _INVERTED_LIST_KEY, F.lit(1 / part_rows), earlier_list
    )
    links = map_tiles(
        tiles,
        _INVERTED_LIST_KEY,
        partial(_verify_candidate_pairs, threshold=threshold, min_shared=min_shared),
        LINKS_SCHEMA,
    )
    is_kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return with_components(grouped_df, links).select(
        "vec_id", "n_links", "component_id", is_kept
    )


def estimate_link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    threshold: float = 0.95,
    *,
    every: int = 100,
    block_rows: int = 2048,
) -> float:
    """Estimate the link recall of ``components`` from :func:`find_near_vector_components`; 1 if no true links exist.

    Ground truth is computed by brute force for vectors whose vec_id is divisible by ``every``. These queries are
    compared with all rows in blocks of about ``block_rows``, with one scan per block.
    """
    is_query = F.col("vec_id") % every == 0
    vectors = embeddings.select("vec_id", "embedding").filter(_is_valid_embedding())
    n_queries = vectors.filter(is_query).count()
    n_blocks = -(-n_queries // block_rows)
    n_true_links = -n_queries
    for block in range(n_blocks):
        queries = vectors.filter(
            is_query & (F.pmod(F.xxhash64("vec_id"), n_blocks) == block)
        ).toArrow()["embedding"]
        count_matches = partial(
            _count_neighbours, queries=queries.combine_chunks(), threshold=threshold
        )
        n_true_links += (
            map_batches(vectors, count_matches, "n long").agg(F.sum("n")).first()[0]
            if len(queries)
            else 0
        )
    return (
        components.filter(is_query).agg(F.sum("n_links")).first()[0] / n_true_links
        if n_true_links
        else 1.0
    )


def choose_pivots(
    vectors: DataFrame, threshold: float, nearest: int, max_pivots: int, seed: int
) -> np.ndarray:
    """Sample unit-length pivots from ``vectors``, separated by at least twice the angle implied by ``threshold``.

    Without this separation, a large near-duplicate cluster would contribute many pivots, ranked only by noise.
    """
    n_vectors, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return np.ones((1, 1), np.float32)
    target_count = max(_MIN_PIVOTS, n_vectors * nearest // _MEAN_LIST_ROWS)
    priority = uniform(seed, "embedding")
    sample = lowest(
        vectors.select("embedding"),
        priority,
        min(target_count, max_pivots, _MAX_PIVOT_ELEMENTS // dimension + 1),
    )
    sample = (
        sample.withColumn("priority", priority)
        .toArrow()
        .sort_by("priority")["embedding"]
        .combine_chunks()
    )
    pivots = _scaled_matrix(sample, int(sample.value_lengths().to_numpy().max()))
    pivots = (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).astype(np.float32)
    n_selected = 0
    for pivot in pivots:
        if not (pivots[:n_selected] @ pivot > 2 * threshold**2 - 1).any():
            pivots[n_selected] = pivot
            n_selected += 1
    return pivots[:n_selected]


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists("embedding", lambda x: x != 0)


def _count_neighbours(
    batches: Batches, queries: pa.Array, threshold: float
) -> Iterator[Columns]:
    lengths = queries.value_lengths().to_numpy()
    query_matrix = _scaled_matrix(queries, lengths.max())
    for block in _iter_row_blocks(
        batches, _ELEMENTS_PER_BLOCK // max(query_matrix.shape) + 1
    ):
        vectors = _scaled_matrix(block["embedding"], lengths.max())
        min_dot_products = threshold * np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(query_matrix, axis=1)
        )
        same_length = block["embedding"].value_lengths().to_numpy()[:, None] == lengths
        yield [
            [
                np.count_nonzero(
                    same_length & (vectors @ query_matrix.T >= min_dot_products)
                )
            ]
        ]


def _iter_row_blocks(batches: Batches, n_rows: int) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, nearest: int
) -> DataFrame:
    """Add a ``permutation`` column with the indices of each vector's nearest pivots, nearest first."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    dimension = pivots.shape[1]
    n_rows = _ELEMENTS_PER_BLOCK // max(pivots.shape) + 1

    def rank_pivots(batches: Batches) -> Iterator[Columns]:
        for block in _iter_row_blocks(batches, n_rows):
            distances = (
                -_scaled_matrix(block["embedding"], dimension).astype(np.float32)
                @ broadcast_pivots.value.T
            )
            closest = np.argpartition(distances, nearest - 1, axis=1)[:, :nearest]
            order = np.argsort(np.take_along_axis(distances, closest, axis=1), axis=1)
            yield *block.columns, matrix_to_list_array(
                np.take_along_axis(closest, order, axis=1)
            )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    return map_batches(vectors, rank_pivots, f"{input_schema}, permutation array<int>")


def _build_inverted_lists(
    indexed: DataFrame, min_shared: int, part_rows: int
) -> DataFrame:
    """Index each vector under each of its pivots. Split long lists by a second pivot, which candidates also share."""
    postings = indexed.withColumn("dimension", F.size("embedding")).withColumn(
        "pivot", F.explode("permutation")
    )
    long_lists = checkpoint_and_measure(
        count_by(postings, ["pivot"], "n_listed").filter(
            F.col("n_listed") > 2 * part_rows
        )
    )
    postings = lookup_join(
        postings, long_lists, ["pivot"], spread_by=["member"], how="left"
    )
    later_pivots = F.filter("permutation", lambda other: other > F.col("pivot"))
    second_pivots = F.when(
        F.col("n_listed").isNotNull() & F.lit(min_shared > 1), later_pivots
    ).otherwise(F.array(F.lit(-1)))
    return postings.withColumn("second_pivot", F.explode(second_pivots)).drop(
        "n_listed"
    )


def _verify_candidate_pairs(
    tile: pa.RecordBatch, threshold: float, min_shared: int
) -> Columns:
    left, right, pair_mask = get_tile_pairs(tile)
    candidates = np.nonzero(
        pair_mask & (_count_shared_pivots(tile, left, right) >= min_shared)
    )
    left_rows = left[candidates[0]]
    right_rows = right[candidates[1]]
    vectors = _scaled_matrix(tile["embedding"], tile["dimension"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = np.empty(len(left_rows))
    block_size = _ELEMENTS_PER_BLOCK // vectors.shape[1] + 1
    for block in (
        slice(start, start + block_size)
        for start in range(0, len(left_rows), block_size)
    ):
        dot_products[block] = np.einsum(
            "ij,ij->i", vectors[left_rows[block]], vectors[right_rows[block]]
        )
    is_linked = np.zeros((len(tile), len(tile)), bool)
    is_linked[left_rows, right_rows] = (
        dot_products / (norms[left_rows] * norms[right_rows]) >= threshold
    )
    links = TileLinkAccumulator(tile)
    for row in np.flatnonzero(is_linked.any(axis=1)):
        links.add(row, np.flatnonzero(is_linked[row]))
    return links.columns()


def _count_shared_pivots(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count each pair's shared pivots. Pairs that also share an earlier list are verified there and score negative."""
    permutations = get_items_and_offsets(tile["permutation"])[0].reshape(len(tile), -1)
    pivot, second_pivot = (tile[name][0].as_py() for name in ("pivot", "second_pivot"))
    pivots, codes = np.unique(permutations, return_inverse=True)
    codes = codes.reshape(permutations.shape)
    pivot_weights = np.where(
        (pivots < max(pivot, second_pivot)) & (pivots != pivot),
        -permutations.shape[1],
        1,
    )
    right_weights = np.zeros((len(pivots), len(right)), np.int16)
    right_weights[codes[right], np.arange(len(right))[:, None]] = pivot_weights[
        codes[right]
    ]
    return sum(right_weights[column] for column in codes[left].T)


def _scaled_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Pad or truncate vectors to ``dimension``, and scale each by a power of two to avoid overflow when squaring."""
    values, offsets = get_items_and_offsets(embeddings)
    lengths = np.diff(offsets)
    if (lengths == dimension).all():
        matrix = values.astype(float).reshape(-1, dimension)
    else:
        matrix = np.zeros((len(lengths), dimension))
        positions = concat_ranges(0, lengths)
        in_bounds = positions < dimension
        matrix[offsets_to_parent_indices(offsets)[in_bounds], positions[in_bounds]] = (
            values[in_bounds]
        )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
