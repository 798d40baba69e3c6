"""Streaming results are independent of micro-batch boundaries and of where a run is interrupted."""

import math
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from kibblefit.domain import AGE_CLASS, AGE_INPUTS, NUMERIC_COLUMNS, NUTRITION_FEATURES
from kibblefit.plans import equivalent_sql
from kibblefit.plans.feeds import incremental
from kibblefit.sources import storage
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT, TABLE_SCHEMAS
from kibblefit.sources.tables import read_table
from kibblefit.streaming import tables as stored_tables
from kibblefit.streaming.cereals import CsvIngest, SubmissionScores
from kibblefit.streaming.dogs import OwnerCounts
from kibblefit.streaming.enriched_register import (
    EnrichedRegister,
    split_into_time_batches,
)
from kibblefit.streaming.feeds import stream_lines, stream_table
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, run_sql
from tests.support.sessions import settings
from tests.support.tables import read_rows, write_csv_files, write_table


class FeedReplay:
    """A copy of the source tables in which one feed starts empty and is replayed in three chunks."""

    def __init__(self, spark, source, feed, base_dir):
        self.spark = spark
        self.feed = feed
        self.tables = base_dir / "tables"
        self.state = base_dir / "state"
        (self.tables / f"{feed}.parquet").mkdir(parents=True)
        for name in TABLE_SCHEMAS.keys() - {feed}:
            write_table(self.tables / f"{name}.parquet", name, read_rows(source, name))
        self._rows = read_rows(source, feed)

    def deliver(self, chunk_id):
        write_table(
            self.tables / f"{self.feed}.parquet/{chunk_id}.parquet",
            self.feed,
            self._rows[chunk_id::3],
        )

    def run(self, query):
        return query(self.spark, str(self.tables), str(self.state)).collect()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        last_commit = max(self.state.glob("checkpoint/commits/[0-9]"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()

    def run_with_restarts(self, query, after_first_run=lambda: None):
        self.deliver(0)
        self.run(query)
        after_first_run()
        self.deliver(1)
        self.run(query)
        self.forget_last_commit()
        self.deliver(2)
        return self.run(query)

    def clear(self, name):
        write_table(self.tables / f"{name}.parquet", name, [])


def run_equivalent_sql(query, tables):
    return run_sql(equivalent_sql(query), tables)[1]


@pytest.mark.parametrize(
    "query, feed",
    [
        (incremental.stream_csv_ingest, "cereal_csv_lines"),
        (incremental.stream_dogs_per_owner, "dog_arrivals"),
        (incremental.stream_purebred_share_daily, "dog_arrivals"),
        (incremental.stream_estimate_error_daily, "rating_estimates"),
    ],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_tables, tmp_path, query, feed
):
    result = FeedReplay(spark, awkward_tables, feed, tmp_path).run_with_restarts(query)
    assert_same_rows(result, run_equivalent_sql(query, awkward_tables))


def test_failed_write_exposes_no_partial_output(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def write_then_crash(df, path):
        def write(staging_path):
            df.write.parquet(staging_path)
            raise OSError("made-up outage")

        storage.write_atomically(spark, path, write)

    query = incremental.stream_dogs_per_owner
    replay = FeedReplay(spark, awkward_tables, "dog_arrivals", tmp_path)
    assert replay.run(query) == []
    replay.deliver(0)
    rows_before_crash = replay.run(query)
    replay.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(storage, "publish_table", write_then_crash)
        replay.run(query)
    assert_same_rows(
        OwnerCounts(spark, str(replay.state)).result().collect(), rows_before_crash
    )
    replay.deliver(2)
    assert_same_rows(replay.run(query), run_equivalent_sql(query, awkward_tables))


def test_running_stream_picks_up_new_files(spark, awkward_tables, tmp_path):
    replay = FeedReplay(spark, awkward_tables, "dog_arrivals", tmp_path)
    job = OwnerCounts(spark)
    streaming_query = job.start(
        stream_table(spark, str(replay.tables), "dog_arrivals"), every="1 second"
    )
    try:
        for chunk_id in range(3):
            replay.deliver(chunk_id)
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_same_rows(
        job.result().collect(),
        run_equivalent_sql(incremental.stream_dogs_per_owner, awkward_tables),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_feature_summary(spark, tables, tmp_path):
    replay = FeedReplay(spark, tables, "cereal_submissions", tmp_path)
    summaries = replay.run_with_restarts(incremental.stream_feature_summary)
    submissions = brute.deduplicate(read_rows(tables, "cereal_submissions"))
    assert sorted(summary.column_name for summary in summaries) == sorted(
        NUMERIC_COLUMNS
    )
    for name, *summary in summaries:
        brute.assert_summary_matches(
            summary,
            [row[name] for row in submissions if brute.is_finite(row, [name])],
            0.01,
        )


def test_submissions_are_scored_with_saved_model(spark, awkward_tables, tmp_path):
    replay = FeedReplay(spark, awkward_tables, "cereal_submissions", tmp_path)
    scores = replay.run_with_restarts(
        incremental.stream_score_submissions, lambda: replay.clear("cereals")
    )
    fit = brute.least_squares(
        *brute.xy(
            brute.training(awkward_tables, NUTRITION_FEATURES), NUTRITION_FEATURES
        )
    )
    submissions = brute.deduplicate(read_rows(awkward_tables, "cereal_submissions"))
    valid_rows = [
        row for row in submissions if brute.is_finite(row, NUTRITION_FEATURES)
    ]
    predicted = brute.predict(fit, brute.xy(valid_rows, NUTRITION_FEATURES)[0])
    assert_same_rows(
        scores,
        [
            (row["submission_id"], row["submitted_at"], p)
            for row, p in zip(valid_rows, predicted)
        ],
    )
    quarantined = (
        SubmissionScores(spark, None, str(replay.state)).stored().quarantined.collect()
    )
    assert sorted(row.submission_id for row in [*scores, *quarantined]) == sorted(
        r["submission_id"] for r in submissions
    )


def test_incremental_refit_matches_full_fit(spark, awkward_tables, tmp_path):
    replay = FeedReplay(spark, awkward_tables, "cereal_submissions", tmp_path)
    terms = replay.run_with_restarts(
        incremental.stream_linear_refit, lambda: replay.clear("cereals")
    )
    rows = brute.training(awkward_tables, NUTRITION_FEATURES) + brute.holdout(
        awkward_tables, NUTRITION_FEATURES
    )
    fit = np.append(*brute.least_squares(*brute.xy(rows, NUTRITION_FEATURES)))
    assert_same_rows(
        terms,
        [
            (term, value, len(rows))
            for term, value in zip([*NUTRITION_FEATURES, "intercept"], fit)
        ],
    )
    assert storage.list_dir(spark, f"{replay.state}/models") == [
        "0.json",
        "1.json",
        "2.json",
        "3.json",
    ]


def test_ages_are_predicted_with_saved_network(spark, medium_tables, tmp_path):
    replay = FeedReplay(spark, medium_tables, "dog_arrivals", tmp_path)
    result = replay.run_with_restarts(
        incremental.stream_age_predictions, lambda: replay.clear("dog_register")
    )
    train_rows = [
        dog
        for dog in read_rows(medium_tables, "dog_register")
        if dog[AGE_CLASS] is not None
    ]
    vocabs = brute.code_lists(train_rows)
    arrivals = {
        dog["arrival_id"]: dog for dog in read_rows(medium_tables, "dog_arrivals")
    }
    assert sorted(row.arrival_id for row in result) == sorted(arrivals)
    eval_rows, losses = [], []
    for row in result:
        dog = arrivals[row.arrival_id]
        assert (
            row.scored
            == all(dog[name] in vocabs[name] for name in AGE_INPUTS)
            == (row.probabilities is not None)
        )
        assert row.predicted_class == (
            list(vocabs[AGE_CLASS])[np.argmax(row.probabilities)]
            if row.scored
            else None
        )
        if row.scored and dog[AGE_CLASS] is not None:
            eval_rows.append(dog)
            losses.append(
                -math.log(row.probabilities[vocabs[AGE_CLASS][dog[AGE_CLASS]]])
            )
    assert np.mean(losses) <= 1.01 * brute.logistic_loss(train_rows, eval_rows, vocabs)


def test_csv_file_ingest_matches_line_table_ingest(spark, awkward_tables, tmp_path):
    files = write_csv_files(
        tmp_path / "inbox", read_rows(awkward_tables, "cereal_csv_lines")
    )
    job = CsvIngest(spark)
    result_df = job.catch_up(
        stream_lines(spark, files, CEREAL_CSV_LAYOUT, files_per_batch=1)
    )
    assert_same_rows(
        result_df.collect(),
        run_equivalent_sql(incremental.stream_csv_ingest, awkward_tables),
    )
    assert all(
        line.line_text and line.reason for line in job.stored().quarantined.collect()
    )


def test_streamed_file_with_mismatched_header_is_quarantined(spark, tmp_path):
    # Synthetic files: b.csv swaps calories and rating; c.csv has the expected header, but not on its first line.
    header = ",".join(CEREAL_CSV_LAYOUT.header)
    line = "Oats,K,C,40,2,1,200,1,14,8,60,25,2,1,0.75,90"
    swapped = ",".join(
        {"calories": "rating", "rating": "calories"}.get(name, name)
        for name in CEREAL_CSV_LAYOUT.header
    )
    for name, lines in {
        "a": [header, line],
        "b": [swapped, *[line] * 99],
        "c": [line, header, line],
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    job = CsvIngest(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        result_df = job.catch_up(stream_lines(spark, str(tmp_path), CEREAL_CSV_LAYOUT))
    assert_same_rows(
        result_df.collect(),
        [("a.csv", 1, 0, 90.0), ("b.csv", 0, 100, None), ("c.csv", 0, 2, None)],
    )
    assert {line.reason for line in job.stored().quarantined.collect()} == {
        "its file has another header"
    }


def dogs(spark, id_column, owner_ids, first_id=0):
    schema = (
        f"{id_column} bigint, halter_id bigint, rasse1 string, geburtsjahr_hund string"
    )
    return spark.createDataFrame(
        [(*dog, None, None) for dog in enumerate(owner_ids, first_id)], schema
    )


def counts(df):
    return sorted(map(tuple, df.select("halter_id", "anzahl").collect()))


def test_merge_writes_only_new_dogs_and_owner_count_deltas(spark, tmp_path):
    register = EnrichedRegister(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="no starting table"):
        register.merge(dogs(spark, "arrival_id", [1]))
    register.start_from(dogs(spark, "entry_id", [1, 1, 2, 3, None]))
    register.merge(dogs(spark, "arrival_id", [1, 4, None]))
    register.merge(dogs(spark, "arrival_id", [4, 2], first_id=10))
    assert [
        register.dogs.read_batches([batch_id]).count()
        for batch_id in register.dogs.batches()
    ] == [4, 2, 2]
    assert counts(register.counts.read_batches([1])) == [(1, 1), (4, 1)]
    assert (
        counts(register.read()) == [(1, 3)] * 3 + [(2, 2)] * 2 + [(3, 1)] + [(4, 2)] * 2
    )


def test_merge_does_not_scan_or_shuffle_stored_register(
    spark, tmp_path, large_scale_plans
):
    register = EnrichedRegister(spark, str(tmp_path))
    register.start_from(dogs(spark, "entry_id", [1, 1, 2]))
    # Corrupt the register's files so that any plan that reads them fails.
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("*/batch=0/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"no longer Parquet")
    register.merge(dogs(spark, "arrival_id", [1, 3]))
    register.merge(dogs(spark, "arrival_id", [1, 3, 3]))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        original_contents
        and counts(register.read()) == [(1, 3)] * 3 + [(2, 1)] + [(3, 2)] * 2
    )


def test_failed_merge_is_not_visible_until_next_merge_completes(
    spark, tmp_path, monkeypatch
):
    register = EnrichedRegister(spark, str(tmp_path))
    register.start_from(dogs(spark, "entry_id", [1]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(
            register.counts, "add", Mock(side_effect=OSError("made-up outage"))
        )
        register.merge(dogs(spark, "arrival_id", [1]))
    assert counts(register.read()) == [(1, 1)]
    register.merge(dogs(spark, "arrival_id", [1]))
    assert counts(register.read()) == [(1, 2)] * 2


def test_upsert_is_idempotent_and_independent_of_batch_boundaries(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "FULL_COPY_EVERY", 2)
    register = EnrichedRegister(spark, str(tmp_path))
    arrivals_df = read_table(spark, awkward_tables, "dog_arrivals")
    register.start_from(read_table(spark, awkward_tables, "dog_register"))
    for predicate in (
        "arrival_id < 120",
        "arrival_id > 200",
        "arrival_id BETWEEN 100 AND 250",
    ):
        register.merge(arrivals_df.filter(predicate))
    register.merge(arrivals_df)
    assert register.dogs.batches() == [0, 1, 2, 3]
    assert_same_rows(
        register.read().collect(),
        run_equivalent_sql(incremental.enriched_register_upsert, awkward_tables),
    )
    assert not any("batch=1" in file for file in register.counts.read().inputFiles())


def test_upsert_table_compacts_when_superseded_rows_exceed_live_rows(spark, tmp_path):
    table = stored_tables.UpsertTable(
        spark, str(tmp_path), "id bigint, version int", ["id"]
    )
    expected, oldest_live_batches = {}, []
    for batch_id, n_changed in enumerate([20_000, 1, 1, 1, 1, 15_000, 15_000, 1, 1]):
        table.add(
            spark.range(n_changed).selectExpr("id", f"{batch_id} AS version"), batch_id
        )
        expected.update(dict.fromkeys(range(n_changed), batch_id))
        oldest_live_batches.append(table.live_batches()[0])
    assert oldest_live_batches == [0] * 7 + [7] * 2
    assert (
        dict(table.read().collect()) == expected and table.versions().count() == 20_001
    )


def test_stream_resumes_across_compactions(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "FULL_COPY_EVERY", 1)
    query = incremental.stream_dogs_per_owner
    result = FeedReplay(
        spark, awkward_tables, "dog_arrivals", tmp_path
    ).run_with_restarts(query)
    assert_same_rows(result, run_equivalent_sql(query, awkward_tables))


def test_time_batches_are_ordered_and_cover_all_rows(spark, small_tables):
    arrivals_df = read_table(spark, small_tables, "dog_arrivals").select("sent_at")
    batches = [
        sorted(batch_df.collect())
        for batch_df in split_into_time_batches(arrivals_df, "sent_at", 3)
    ]
    assert all(batches) and sum(batches, []) == sorted(arrivals_df.collect())
