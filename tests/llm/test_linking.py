import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kibblefit.llm.linking import (
    connected_components,
    find_spanning_links,
    replicate_into_tiles,
)
from tests.llm.support import brute_force_components


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled),
        *((199, leaf) for leaf in range(160, 200)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    symmetric_edges = {*edges, *(edge[::-1] for edge in edges)}
    roots = [
        root
        for _, root in brute_force_components(
            range(300), lambda *edge: edge in symmetric_edges
        )
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_each_pair_in_group_is_compared_in_exactly_one_bounded_tile(spark):
    df = spark.range(150).selectExpr(
        "id AS member", "if(id < 100, -1, id DIV 5) AS group"
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in replicate_into_tiles(df, ["group"], F.lit(0.1)).collect():
        tiles[row.group, row.low_part, row.high_part].append(row)
    for (_, low, high), tile in tiles.items():
        pairs = itertools.combinations(sorted(tile), 2)
        pair_counts.update(
            (a.member, b.member)
            for a, b in pairs
            if low == high or a.in_high_part != b.in_high_part
        )
    assert (
        max(map(len, tiles.values())) < 40
        and set(pair_counts.values()) == {1}
        and len(pair_counts) == 100 * 99 // 2 + 10 * 10
    )


def test_spanning_links_connect_dense_group_and_leaf_node_with_low_replication(spark):
    def find_links(tiles_df):
        tiled_row_counts.append(tiles_df.count())
        pairs_df = tiles_df.join(
            tiles_df.selectExpr("low_part", "high_part", "member AS root"),
            ["low_part", "high_part"],
        )
        return pairs_df.filter(
            "root < member AND member < 2000 OR member = 2005 AND root = 777"
        ).select("member", "root")

    tiled_row_counts = []
    df = spark.range(2010).selectExpr("id AS member", "0L AS group")
    roots = dict(
        connected_components(
            find_spanning_links(df, ["group"], F.lit(1 / 20), find_links)
        ).collect()
    )
    assert roots == dict.fromkeys([*range(1, 2000), 2005], 0)
    assert (
        sum(tiled_row_counts)
        < 5 * 2010
        < replicate_into_tiles(df, ["group"], F.lit(1 / 20)).count() / 20
    )


def test_already_compared_rows_are_tiled_only_against_remaining_rows(spark):
    df = spark.range(210).selectExpr("id AS member", "0 AS group")
    tiles_df = replicate_into_tiles(
        df, ["group"], F.lit(1 / 8), met_in=F.when(df.member < 200, 7)
    )
    pairs_df = tiles_df.join(
        tiles_df.selectExpr("low_part", "high_part", "member AS other"),
        ["low_part", "high_part"],
    )
    assert (
        pairs_df.filter("other >= 200").select("member", "other").distinct().count()
        == 210 * 10
    )
    assert tiles_df.count() == 200 * 2 + 10 * 27
