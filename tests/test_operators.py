from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pytest import approx

from kibblefit.operators import blocks, joins, sizing
from kibblefit.operators.encoding import Vocabularies, encode_key
from kibblefit.operators.frames import rename_column
from kibblefit.operators.joins import add_group_counts, count_by, lookup_join
from kibblefit.operators.profile import profile_columns
from kibblefit.operators.ranking import find_frequent_keys
from kibblefit.operators.running import add_row_numbers, add_running_totals
from kibblefit.operators.sizing import checkpoint_and_measure, measured_in_cache
from kibblefit.plans import equivalent_sql
from kibblefit.plans.cereals.preparation import rating_quartiles_by_maker
from kibblefit.plans.dogs.register import distinct_owners_by_breed, owner_count_joinback
from kibblefit.session import (
    AUTO_BROADCAST,
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_broadcast_threshold,
)
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, run_sql
from tests.support.sessions import get_query_plan, settings
from tests.support.tables import read_rows, write_tables

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def largest_partition_share(df):
    sizes = Counter(
        row.partition
        for row in df.select("*", F.spark_partition_id().alias("partition")).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_group_counts_spread_hot_key_across_partitions(
    spark, large_scale_plans, hot_key
):
    df = spark.range(30_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    with settings(spark, FIXED_PARTITIONS_CONF):
        counted_df = add_group_counts(df, {"n": ["key"]}, spread_by=["id"])
        assert largest_partition_share(counted_df) < 0.08
    assert dict(counted_df.groupBy("n").count().collect()) == {
        10_000: 10_000,
        1: 20_000,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_when_hot_keys_exceed_limit(
    spark, large_scale_plans, monkeypatch, how
):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 2)
    df = spark.range(500).selectExpr("nullif(id % 7, 3) AS key", "id")
    lookup_df = spark.range(2, 20).selectExpr(
        "nullif(id, 19) AS key", "id * 10 AS value"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        for length in (1, 1000)
    )
    with settings(spark, {BROADCAST_BYTES: "4k"}):
        assert get_broadcast_threshold(spark) == 4096
        assert (
            checkpoint_and_measure(small_df).fits_broadcast
            and not checkpoint_and_measure(large_df).fits_broadcast
        )
        assert "_piece" not in get_query_plan(
            lookup_join(
                spark.range(99),
                checkpoint_and_measure(small_df),
                ["id"],
                spread_by=["id"],
            )
        )
        assert "_piece" in get_query_plan(
            lookup_join(
                spark.range(99),
                checkpoint_and_measure(large_df),
                ["id"],
                spread_by=["id"],
            )
        )


def test_falls_back_to_sort_merge_join_when_table_exceeds_task_memory(
    spark, large_scale_plans, monkeypatch
):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, -1, id DIV 2) AS key")
    hash_join_df = add_group_counts(df, {"n": ["key"]}, spread_by=["id"])
    monkeypatch.setattr(sizing, "_HASHED_BYTES_PER_TASK", 100)
    merge_join_df = add_group_counts(df, {"n": ["key"]}, spread_by=["id"])
    assert "ShuffledHashJoin" in get_query_plan(
        hash_join_df
    ) and "SortMergeJoin" in get_query_plan(merge_join_df)
    assert sorted(hash_join_df.collect()) == sorted(merge_join_df.collect())


@pytest.mark.parametrize("common_key", ["-1", "NULL"])
def test_common_key_is_not_shuffled_when_counts_exceed_broadcast_threshold(
    spark, monkeypatch, common_key
):
    monkeypatch.setattr(joins, "_MAX_COMMON_KEYS", 10)
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "id", f"if(id < 999, {common_key}, id DIV 2) AS key"
    )
    with settings(
        spark, {**FIXED_PARTITIONS_CONF, BROADCAST_BYTES: "1k", HOT_KEY_ROWS: "10"}
    ):
        counted_df = add_group_counts(df, {"n": ["key"]}, spread_by=["id"])
        actual = counted_df.withColumn("partition", F.spark_partition_id()).collect()
    assert Counter(row.n for row in actual) == {999: 999, 2: 2000, 1: 1}
    assert len({row.partition for row in actual if row.n == 999}) == 1


@pytest.mark.parametrize("n_common", [0, 20])
def test_group_counts_skip_second_scan_when_common_keys_cover_few_rows(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(joins, "_MAX_COMMON_KEYS", 10)
    df = spark.range(3000).selectExpr("id", f"if(id < {n_common}, -1, id DIV 2) AS key")
    with settings(spark, {BROADCAST_BYTES: "1k"}):
        counted_df = add_group_counts(df, {"n": ["key"]}, spread_by=["id"])
    assert "Union" not in get_query_plan(counted_df)
    assert Counter(row.n for row in counted_df.collect()) == Counter(
        {n_common: n_common, 2: 3000 - n_common}
    )


def test_owner_counts_drop_null_owners_and_keep_duplicates_in_both_union_branches(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "_MAX_COMMON_KEYS", 10)
    owners = [*range(200), *range(100), *[-1, None] * 90, 5, 5, 6]
    dogs = [
        {"entry_id": n, "halter_id": owner, "rasse1": ["a", "", None][n % 3]}
        for n, owner in enumerate(owners)
    ]
    tables = write_tables(tmp_path, dog_register=dogs + dogs[::40])
    with settings(spark, {BROADCAST_BYTES: "1k"}):
        counted_df = owner_count_joinback(spark, tables)
    columns, expected = run_sql(equivalent_sql(owner_count_joinback), tables)
    assert "Union" in get_query_plan(counted_df) and counted_df.columns == columns
    assert_same_rows(counted_df.collect(), expected)


def test_broadcast_can_be_disabled_and_rejects_invalid_threshold(spark):
    with settings(spark, {AUTO_BROADCAST: "-1"}):
        assert not checkpoint_and_measure(spark.range(0)).fits_broadcast
    with settings(spark, {BROADCAST_BYTES: "plenty"}), pytest.raises(
        ValueError, match="such as 32m"
    ):
        get_broadcast_threshold(spark)


def test_measured_in_cache_matches_checkpoint_size_and_unpersists(spark):
    df = spark.range(50).selectExpr("id", "repeat('x', int(id)) AS text")
    checkpointed = checkpoint_and_measure(df)
    with measured_in_cache(df) as cached:
        assert (cached.n_rows, cached.n_bytes) == (
            checkpointed.n_rows,
            checkpointed.n_bytes,
        ) and df.is_cached
    assert not df.is_cached
    for derived_df in (
        df.selectExpr("id", "id * 2 AS twice"),
        df.selectExpr("text", "1 AS one"),
    ):
        assert (
            checkpointed.bounding(derived_df).n_bytes
            >= checkpoint_and_measure(derived_df).n_bytes
        )


def test_running_totals_over_many_ranges(spark, large_scale_plans):
    values = [*range(-50, 50), None]
    rows = [
        (group, value, index)
        for group in ("a", None)
        for index, value in enumerate(values)
    ]
    measured = checkpoint_and_measure(
        spark.createDataFrame(rows, "group string, value int, amount int")
    )
    totals_df = add_running_totals(measured, ["group"], "value", ["amount"])
    expected = [
        (*row, sum(range(row[2])), sum(range(101)), values[row[2] - 1]) for row in rows
    ]
    actual_df = totals_df.select(
        *measured.rows.columns, "amount_before", "amount_total", "previous_value"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_row_numbering_avoids_partition_skew_on_clustered_keys(
    spark, large_scale_plans
):
    keys_df = spark.range(5000).selectExpr("if(id = 0, 4000000000000000000, id) AS key")
    with settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = add_row_numbers(
            checkpoint_and_measure(keys_df), [], "key", "code"
        ).rows
        assert largest_partition_share(numbered_df) < 0.12
    assert [row.code for row in sorted(numbered_df.collect())] == list(range(5000))


def test_encoding_sorts_nulls_last_and_round_trips(spark):
    df = spark.createDataFrame(
        list(enumerate(["b", "a", None, "c", "c"])), "id int, letter string"
    )
    vocabs = Vocabularies.fit(df, ["letter"])
    encoded_df = vocabs.encode(df, ["letter"], spread_by=["id"]).drop("letter")
    assert [row.letter_code for row in sorted(encoded_df.collect())] == [
        1,
        0,
        3,
        2,
        2,
    ] and vocabs.sizes == {"letter": 4}
    assert_same_rows(
        vocabs.decode(encoded_df, ["letter"], spread_by=["id"])
        .drop("letter_code")
        .collect(),
        df.collect(),
    )


def test_broadcast_is_decided_per_vocabulary(spark):
    df = spark.range(1000).selectExpr(
        "id", "lpad(id, 4, '0') AS many", "string(id % 2) AS few"
    )
    with settings(spark, {BROADCAST_BYTES: "4k"}):
        vocabs = Vocabularies.fit(df, ["many", "few"])
        assert (
            vocabs.lists["few"].fits_broadcast
            and not vocabs.lists["many"].fits_broadcast
        )
        encoded_df = vocabs.encode(df, ["many", "few"], spread_by=["id"]).select(
            "id", "many_code", "few_code"
        )
    assert sorted(encoded_df.collect()) == [(i, i, i % 2) for i in range(1000)]


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_encode_key_preserves_order_across_word_boundaries_and_extreme_values(
    spark, request, plans
):
    request.getfixturevalue(plans)
    keys = [
        -(2**63),
        -(2**63) + 63,
        *range(-130, 130),
        191,
        2**40,
        2**63 - 64,
        2**63 - 1,
        None,
    ]
    df = spark.createDataFrame(
        [(key, code) for code, key in enumerate(keys)] * 2, "key bigint, expected int"
    )
    encoded_rows = encode_key(df, "key", "code", spread_by=["expected"]).collect()
    assert len(encoded_rows) == 2 * len(keys) and all(
        row.code == row.expected for row in encoded_rows
    )


@pytest.mark.parametrize("n_null", [0, 1, 2])
def test_group_counts_treat_rare_null_keys_as_a_group(spark, n_null):
    keys = [("a", 1), ("a", 1), ("a", 2), ("b", 2), *[(None, 1)] * n_null]
    df = spark.createDataFrame(keys, "letter string, number int")
    counted_df = add_group_counts(
        df, {"n_letter": ["letter"], "n_both": df.columns}, spread_by=df.columns
    )
    letter_counts = Counter(letter for letter, _ in keys)
    assert_same_rows(
        counted_df.collect(),
        [(*key, letter_counts[key[0]], keys.count(key)) for key in keys],
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {BROADCAST_BYTES: "1k"},
        {BROADCAST_BYTES: "1k", HOT_KEY_ROWS: "10"},
        {AUTO_BROADCAST: "-1", HOT_KEY_ROWS: "10"},
    ],
)
def test_nested_group_counts_handle_nulls_string_variants_and_duplicates_in_every_plan(
    spark, limits
):
    owners = [*range(300), *range(100), *range(0, 100, 5), *[-1, None] * 31]
    texts = ["a", "A", "a ", "", None]
    rows = [(n, owner, texts[n % 5], n % 3) for n, owner in enumerate(owners)] + [
        (7, -1, "b", None)
    ]
    rows += rows[::50]
    df = spark.createDataFrame(rows, "`row.id` int, owner long, text string, kind int")
    groups = {
        "n_both": ["text", "owner"],
        "n_text": ["text"],
        "n_owner": ["owner"],
        "n_kind": ["owner", "kind"],
    }
    keys = [
        [[row[df.columns.index(key)] for key in group] for row in rows]
        for group in groups.values()
    ]
    with settings(spark, limits):
        counted_df, empty_df = (
            add_group_counts(input_df, groups, spread_by=["`row.id`"])
            for input_df in (df, df.limit(0))
        )
        assert (
            counted_df.columns == empty_df.columns == [*df.columns, *groups]
            and not empty_df.collect()
        )
        assert_same_rows(
            counted_df.collect(),
            [(*row, *(k.count(k[n]) for k in keys)) for n, row in enumerate(rows)],
        )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_nested_group_counts_spread_hot_key_across_partitions(
    spark, large_scale_plans, hot_key
):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key", "0 AS kind"
    )
    with settings(spark, FIXED_PARTITIONS_CONF):
        counted_df = add_group_counts(
            df, {"n": ["key"], "n_kind": ["key", "kind"]}, spread_by=["id"]
        )
        assert largest_partition_share(counted_df) < 0.08


def test_nested_group_counts_skip_singleton_groups(spark, monkeypatch):
    def count_by_spy(rows, keys, name):
        input_counts[name] = rows.count()
        return count_by(rows, keys, name)

    input_counts = {}
    df = spark.range(100).selectExpr("id", "greatest(id, 9) AS key", "id % 2 AS kind")
    monkeypatch.setattr(joins, "count_by", count_by_spy)
    add_group_counts(df, {"n": ["key"], "n_kind": ["key", "kind"]}, spread_by=["id"])
    assert input_counts == {"n": 100, "n_kind": 10}


def test_profile_is_identical_with_and_without_key(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, ""), (None, None)], "id int, letter string"
    )
    expected = [(1, "id", "int", 4, 1, 3), (2, "letter", "string", 4, 1, 2)]
    assert (
        sorted(profile_columns(df).collect())
        == sorted(profile_columns(df, key="id").collect())
        == expected
    )


def test_frequent_key_threshold_is_inclusive(spark):
    keys_df = spark.range(0, 100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1000 = 1 AND id > 1 THEN -2 ELSE id END AS key"
    )
    assert find_frequent_keys(keys_df, "key", 0.001).collect() == [(-1, 100, 100_000)]


def test_rename_column_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="no column"):
        rename_column(spark.range(1), "absent", "present")


@pytest.mark.parametrize("merge_tasks", [None, 3])
def test_block_aggregates_cover_every_row(spark, merge_tasks):
    df = (
        spark.range(0, 50_000, numPartitions=9)
        .selectExpr("id", "1")
        .filter("id >= 10000")
    )
    sums = blocks.aggregate_blocks(
        df, lambda block: block.sum(axis=0), merge_tasks=merge_tasks
    )
    assert sums.tolist() == [sum(range(10_000, 50_000)), 40_000]
    assert (
        blocks.aggregate_blocks(df.filter("id < 0"), lambda block: block.sum(axis=0))
        is None
    )


def test_group_aggregates_are_correct_when_groups_exceed_task_buffer(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_GROUPS_HELD_AT_ONCE", 5)
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 40)) AS key", "id"
    )
    states = blocks.aggregate_groups(df, lambda block: block.sum(axis=0))
    sums_df = blocks.finalize_groups(
        states, lambda key, state: (key, int(state[0])), "key string, total bigint"
    )
    assert_same_rows(sums_df.collect(), df.groupBy("key").sum("id").collect())


def test_maker_quartiles_are_within_rank_error(spark, tables):
    ratings_by_maker = defaultdict(list)
    for row in brute.training(tables, []):
        ratings_by_maker[row["mfr"]].append(row["rating"])
    for maker, *summary in rating_quartiles_by_maker(spark, tables).collect():
        brute.assert_summary_matches(summary, ratings_by_maker.pop(maker), 0.0001)
    assert not ratings_by_maker


def test_distinct_owner_estimates_are_within_ten_percent(spark, tables):
    owners_by_breed = defaultdict(list)
    for dog in read_rows(tables, "dog_register"):
        owners_by_breed[dog["rasse1"]].append(dog["halter_id"])
    for breed, n_dogs, n_owners in distinct_owners_by_breed(spark, tables).collect():
        owner_ids = owners_by_breed.pop(breed)
        assert n_dogs == len(owner_ids) and n_owners == approx(
            len(set(owner_ids) - {None}), rel=0.1, abs=2
        )
    assert not owners_by_breed
