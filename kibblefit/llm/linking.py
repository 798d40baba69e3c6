"""Shared helpers for similarity joins: exact-duplicate grouping, bounded-size tiles, and connected components.

Pairs are materialized only within a tile. Each tile emits one row per linked member, with its link count and a
member it is connected to, so a group's output scales with its number of tiles rather than its number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import Batches, Columns, iter_key_groups, map_batches
from kibblefit.llm.corpus import stored
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure

TILE_KEY = ("low_part", "high_part")
MEMBER_COLUMNS = ("member", "first_id", "copies")
LINKS_SCHEMA = "member long, first_id long, root long, n_links long"

_SMALL_GROUP_PARTS = 16


def assign_duplicate_groups(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` number, and group rows that have the same non-null ``digest``.

    The row with the smallest id is the group's representative: ``member`` is its row number, ``first_id`` is its
    id, and ``copies`` is the group size.
    """
    df = stored(df.withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = df.filter(F.col("digest").isNotNull()).groupBy("digest")
    groups = groups.agg(
        _min_by_id(id_column, "row").alias("first"), F.count("*").alias("copies")
    )
    duplicates = checkpoint_and_measure(
        groups.filter(F.col("copies") > 1).select(
            "digest", "first.id", "first.member", "copies"
        )
    )
    grouped_df = lookup_join(df, duplicates, ["digest"], spread_by=["row"], how="left")
    defaults = {"member": F.col("row"), "copies": F.lit(1)}
    grouped_df = grouped_df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
    return grouped_df.withColumn("first_id", F.coalesce("id", id_column)).drop("id")


def select_representatives(grouped_df: DataFrame) -> DataFrame:
    """Return one row per duplicate group, excluding rows with a null digest, which cannot be linked."""
    return grouped_df.filter(
        F.col("digest").isNotNull() & (F.col("row") == F.col("member"))
    )


def replicate_into_tiles(
    members: DataFrame,
    group_keys: Sequence[str],
    load: Column,
    met_in: Column | None = None,
) -> DataFrame:
    """Replicate rows into tiles (``group_keys`` and :data:`TILE_KEY`), covering each pair in a group exactly once.

    Each group is hashed into as many parts as its total ``load``, rounded up. There is one tile for each pair of
    parts, including each part paired with itself. ``in_high_part`` marks which side of the tile a row is on.

    Rows with the same non-null ``met_in`` need not be compared. The largest such subset of a group (``settled``) gets
    its own parts, paired only with the other parts, so near-duplicates spanning many groups are fully tiled only once.
    """
    members = members.withColumn("met_in", F.lit(met_in).cast("long"))
    return _explode_tiles(members, group_keys, _parts(members, group_keys, load))


def find_spanning_links(
    members: DataFrame,
    group_keys: Sequence[str],
    load: Column,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return links that form the same components as ``find_links(replicate_into_tiles(...))``.

    The work is linear in the size of a dense group. A large group is first hashed into parts twice, and links within
    those parts connect most of it. The second pass then skips pairs inside the group's largest component.
    """
    unlinked = members.withColumn("met_in", F.lit(None).cast("long"))
    parts = _parts(unlinked, group_keys, load)
    if (parts.figures["most"] or 0) <= _SMALL_GROUP_PARTS:
        return find_links(_explode_tiles(unlinked, group_keys, parts))
    large_groups = parts.bounding(
        parts.rows.filter(F.col("n_parts") > _SMALL_GROUP_PARTS)
    )
    part_ids = F.array(
        *(
            2 * F.pmod(F.xxhash64("member", F.lit(salt)), "n_parts") + salt
            for salt in (0, 1)
        )
    )
    assigned = lookup_join(
        members,
        large_groups,
        group_keys,
        spread_by=["member"],
        key_counts=large_groups.rows,
    )
    assigned = assigned.select(*members.columns, F.explode(part_ids).alias("low_part"))
    initial_links = checkpoint_and_measure(
        find_links(
            assigned.withColumns(
                {"high_part": "low_part", "in_high_part": F.lit(False)}
            )
        )
    ).rows
    with_roots = members.join(
        connected_components(initial_links.select("member", "root")), "member", "left"
    )
    return initial_links.union(
        find_links(
            replicate_into_tiles(with_roots, group_keys, load, F.col("root")).drop(
                "root"
            )
        )
    )


def map_tiles(
    tiles: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile with at least two rows."""
    keys = [*group_keys, *TILE_KEY]

    def process_tiles(batches: Batches) -> Iterator[Columns]:
        return filter(
            None,
            (func(tile) for tile in iter_key_groups(batches, keys) if len(tile) > 1),
        )

    # Use a fixed partition count, because a tile's size in bytes is a poor predictor of its compute cost.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        tiles.repartition(n_partitions, *keys).sortWithinPartitions(*keys),
        process_tiles,
        schema,
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices, and a boolean mask of the pairs to compare in this tile."""
    if tile["low_part"][0] == tile["high_part"][0]:
        rows = np.arange(len(tile))
        return rows, rows, rows[:, None] < rows
    is_high = tile["in_high_part"].to_numpy(zero_copy_only=False)
    left = np.flatnonzero(~is_high)
    right = np.flatnonzero(is_high)
    return left, right, np.ones((len(left), len(right)), bool)


class TileLinkAccumulator:
    """Tracks link counts and connected components within a tile without storing individual links."""

    def __init__(self, tile: pa.RecordBatch):
        self._tile = tile
        self._copies = tile["copies"].to_numpy()
        self._roots = tile["member"].to_numpy().copy()
        self._n_links = np.zeros(len(tile), np.int64)

    def not_connected_to(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self._roots[candidates] != self._roots[row]]

    def add(self, row: int, neighbours: np.ndarray) -> None:
        self._n_links[row] += self._copies[neighbours].sum()
        self._n_links[neighbours] += self._copies[row]
        roots_to_merge = self._roots[
            np.append(self.not_connected_to(row, neighbours), row)
        ]
        if len(roots_to_merge) > 1:
            self._roots[np.isin(self._roots, roots_to_merge, kind="sort")] = (
                roots_to_merge.min()
            )

    def columns(self) -> Columns:
        """Return the linked rows as columns matching :data:`LINKS_SCHEMA`."""
        rows = np.flatnonzero(self._n_links)
        member, first_id = (
            self._tile[name].take(rows) for name in ("member", "first_id")
        )
        return member, first_id, self._roots[rows], self._n_links[rows]


def with_components(grouped_df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to the output of :func:`assign_duplicate_groups`.

    Exact duplicates count as linked. ``component_id`` is the component's smallest id; exactly one row with it is kept.
    """
    links = checkpoint_and_measure(links).rows
    linked = links.groupBy("member").agg(
        F.min("first_id").alias("first_id"), F.sum("n_links").alias("n_links")
    )
    linked = linked.join(
        connected_components(links.select("member", "root")), "member", "left"
    )
    linked = linked.withColumn("root", F.coalesce("root", "member"))
    components = linked.groupBy("root").agg(
        _min_by_id("first_id", "member").alias("first")
    )
    components = components.select(
        "root",
        F.col("first.id").alias("component_id"),
        F.col("first.member").alias("kept_row"),
    )
    membership = checkpoint_and_measure(
        lookup_join(
            linked, checkpoint_and_measure(components), ["root"], spread_by=["member"]
        ).drop("root", "first_id")
    )
    return lookup_join(
        grouped_df, membership, ["member"], spread_by=["row"], how="left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "first_id"),
            "kept": F.col("row") == F.coalesce("kept_row", "member"),
        }
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (member, root) for each non-root node in the two-column ``pairs``; a root is its component's minimum.

    A node's parent is its smallest neighbour. Each iteration attaches nodes to their grandparents and moves all other
    edges to their endpoints' parents, halving long paths until every component is a star. Iterations end in reliable
    checkpoints, and the edges of a high-degree node are never collected in one place.
    """
    endpoints = [F.col(name) for name in pairs.columns]
    while True:
        edges = pairs.select(
            F.greatest(*endpoints).alias("member"), F.least(*endpoints).alias("root")
        )
        edges = checkpoint_and_measure(
            edges.filter(F.col("member") != F.col("root")).distinct()
        ).rows
        symmetric_edges = edges.toDF("node", "other").union(
            edges.select("root", "member")
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("parent"), F.count("*").alias("degree")
        )
        unconverged = checkpoint_and_measure(
            nodes.filter(
                (F.col("parent") < F.col("node")) & (F.col("degree") > 1)
            ).drop("degree")
        )
        if not unconverged.n_rows:
            return edges
        pairs = edges
        for endpoint in ("member", "root"):
            parents = unconverged.bounding(
                unconverged.rows.toDF(endpoint, f"{endpoint}_parent")
            )
            pairs = lookup_join(
                pairs, parents, [endpoint], spread_by=["member", "root"], how="left"
            )
        new_member = F.when(
            F.col("member_parent") != F.col("root"), F.col("member_parent")
        ).otherwise(F.col("member"))
        endpoints = [new_member, F.coalesce("root_parent", "root")]


def _parts(members: DataFrame, group_keys: Sequence[str], load: Column) -> SizedFrame:
    """Return each multi-part group's ``settled`` subset, ``n_open`` parts for its other rows, and total ``n_parts``."""
    subsets = members.groupBy(*group_keys, "met_in").agg(
        F.sum(load).alias("load"), F.count("*").alias("n_rows")
    )
    largest_subset = F.max(
        F.when(
            F.col("met_in").isNotNull() & (F.col("load") > 1),
            F.struct("load", "met_in"),
        )
    )
    settled_load = F.coalesce(largest_subset["load"], F.lit(0))
    n_open = F.greatest(F.ceil(F.sum("load") - settled_load), F.lit(1))
    group_sizes = subsets.groupBy(*group_keys).agg(
        largest_subset["met_in"].alias("settled"),
        n_open.alias("n_open"),
        (n_open + F.ceil(settled_load)).alias("n_parts"),
        F.sum("n_rows").alias("n_rows"),
    )
    return checkpoint_and_measure(
        group_sizes.filter(F.col("n_parts") > 1), most=F.max("n_parts")
    )


def _explode_tiles(
    members: DataFrame, group_keys: Sequence[str], parts: SizedFrame
) -> DataFrame:
    joined = lookup_join(
        members,
        parts,
        group_keys,
        spread_by=["member"],
        how="left",
        key_counts=parts.rows,
    )
    n_open, n_parts = (F.coalesce(name, F.lit(1)) for name in ("n_open", "n_parts"))
    is_settled = F.col("met_in") == F.col("settled")
    member_hash = F.xxhash64("member")
    other_part = F.col("other_part")
    part = F.when(is_settled, n_open + F.pmod(member_hash, n_parts - n_open)).otherwise(
        F.pmod(member_hash, n_open)
    )
    other_parts = F.sequence(
        F.lit(0), F.when(is_settled, n_open).otherwise(n_parts) - 1
    )
    return joined.withColumn("other_part", F.explode(other_parts)).select(
        *members.drop("met_in").columns,
        F.least(part, other_part).alias("low_part"),
        F.greatest(part, other_part).alias("high_part"),
        (part > other_part).alias("in_high_part"),
    )


def _min_by_id(id_column: str, member_column: str) -> Column:
    """Aggregate to the ``id`` and ``member`` of the row with the smallest id, ordering nulls last."""
    return F.min(
        F.struct(
            F.isnull(id_column),
            F.col(id_column).alias("id"),
            F.col(member_column).alias("member"),
        )
    )
