import math
from collections import Counter

import pytest

from kibblefit.operators.splits import sample_one_row, split_at_random, split_exactly
from kibblefit.plans.cereals.preparation import cereal_random_split
from kibblefit.plans.dogs.preparation import dog_exact_split, random_labelled_dog
from tests.support.tables import read_rows


def n_test(rows):
    return sum(row.side == "test" for row in rows)


def test_random_split_holds_out_about_20_percent_of_each_subset(spark, tables):
    rows = sorted(cereal_random_split(spark, tables).collect())
    assert [row.cereal_id for row in rows] == sorted(
        row["cereal_id"] for row in read_rows(tables, "cereals")
    )
    for subset in (rows, rows[: len(rows) // 10], rows[::5]):
        assert abs(n_test(subset) - len(subset) / 5) <= 2 * math.sqrt(len(subset))


def test_validation_set_is_sampled_only_from_training_set(spark):
    two_way = dict(split_at_random(spark.range(5000), "id", 0.2).collect())
    three_way = dict(
        split_at_random(spark.range(5000), "id", 0.2, validation_share=0.3).collect()
    )
    transitions = Counter(
        (split_name, three_way[key]) for key, split_name in two_way.items()
    )
    assert set(transitions) == {
        ("test", "test"),
        ("train", "train"),
        ("train", "validation"),
    }
    assert abs(transitions["train", "validation"] - 1500) <= 2 * math.sqrt(5000)
    with pytest.raises(ValueError):
        split_at_random(spark.range(1), "id", 0.6, validation_share=0.6)


def test_exact_split_holds_out_25_percent_and_is_unbiased_across_subsets(spark, tables):
    rows = sorted(dog_exact_split(spark, tables).collect())
    dogs = [
        (dog["entry_id"], dog["alter_halter"])
        for dog in read_rows(tables, "dog_register")
    ]
    assert [row[:2] for row in rows] == sorted(
        dog for dog in dogs if dog[1] is not None
    )
    assert n_test(rows) == math.ceil(len(rows) / 4)
    for subset in (
        rows[: len(rows) // 10],
        rows[::4],
        [row for row in rows if row.alter_halter == "41-50"],
    ):
        assert abs(n_test(subset) - len(subset) / 4) <= 2.5 * math.sqrt(len(subset))


@pytest.mark.parametrize(
    "n_rows, share, expected",
    [(0, 0.25, 0), (1, 0.25, 1), (5, 0.25, 2), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_exact_split_sizes(spark, n_rows, share, expected):
    assert n_test(split_exactly(spark.range(n_rows), "id", share).collect()) == expected


def test_exact_split_is_unchanged_with_multiple_passes(spark, request):
    df = spark.range(100_001)
    expected = split_exactly(df, "id", 0.25).filter("side = 'test'").collect()
    request.getfixturevalue("large_scale_plans")
    assert split_exactly(df, "id", 0.25).filter("side = 'test'").collect() == expected
    assert len(expected) == 25_001


@pytest.mark.parametrize("split", [split_at_random, split_exactly])
def test_splits_depend_on_seed_not_partitioning(spark, split):
    df = spark.range(400)
    assignments = sorted(split(df, "id", 0.25).collect())
    assert (
        sorted(split(df.orderBy(-df.id).repartition(7), "id", 0.25).collect())
        == assignments
    )
    assert sorted(split(df, "id", 0.25, seed=1).collect()) != assignments
    with pytest.raises(ValueError):
        split(df, "id", 25)


def test_random_labelled_dog_returns_one_labelled_record(spark, tables):
    labelled = {
        dog["entry_id"]: dog
        for dog in read_rows(tables, "dog_register")
        if dog["alter_halter"] is not None
    }
    (sampled,) = random_labelled_dog(spark, tables).collect()
    assert (
        sampled.asDict().items()
        <= {**labelled[sampled.entry_id], "n_candidates": len(labelled)}.items()
    )


def test_sample_one_row_can_return_any_row(spark):
    df = spark.range(3)
    sample_counts = Counter(
        sample_one_row(df, "id", seed).first().id for seed in range(30)
    )
    assert len(sample_counts) == 3 and min(sample_counts.values()) >= 3
    assert (
        sample_one_row(df.repartition(2), "id").collect()
        == sample_one_row(df, "id").collect()
    )
