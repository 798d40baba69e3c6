"""Results are unchanged when a task fails partway through and is retried, e.g. after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pytest import approx

from kibblefit.models.moments import compute_moments
from kibblefit.operators.joins import add_group_counts
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.operators.splits import split_exactly
from kibblefit.sources.triage import REASON_COL, write_triage
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(0, 30_000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 2) AS key"
    )


def inject_task_failures(df):
    """Return the same rows, but make each task's first attempt fail after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up outage")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_checkpoint_and_measure_does_not_double_count_on_retry(rows):
    measured = checkpoint_and_measure(inject_task_failures(rows), total=F.sum("id"))
    assert (measured.n_rows, measured.rows.count(), measured.figures["total"]) == (
        30_000,
        30_000,
        sum(range(30_000)),
    )


def test_moments_do_not_double_count_on_retry(rows):
    assert compute_moments(inject_task_failures(rows), rows.columns).pack() == approx(
        compute_moments(rows, rows.columns).pack()
    )


def test_salted_group_counts_are_unchanged_on_retry(rows, large_scale_plans):
    retried_df, baseline_df = (
        add_group_counts(df, {"n": ["key"]}, spread_by=["id"])
        for df in (inject_task_failures(rows), rows)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_split_assignments_are_unchanged_on_retry(rows):
    retried_df, baseline_df = (
        split_exactly(df, "id", 0.25) for df in (inject_task_failures(rows), rows)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_triage_writes_each_row_exactly_once_on_retry(rows, tmp_path):
    validated_df = inject_task_failures(rows).withColumn(
        REASON_COL, F.when(F.col("key") < 0, "negative")
    )
    triage = write_triage(validated_df, f"{tmp_path}/table")
    assert_same_rows(
        triage.accepted.union(triage.quarantined.drop(REASON_COL)).collect(),
        rows.collect(),
    )
