import pytest
from pyspark import TaskContext

import corpus_pipeline
from kibblefit.llm.corpus import read_corpus_table, read_documents, stored
from kibblefit.llm.repeats import remove_repeats
from tests.llm.test_jaccard import expected_components
from tests.llm.test_packing import sequence_lengths
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def collect_texts(docs):
    return [(row.doc_id, row.text) for row in docs.collect()]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, medium_tables, tokenizer_folder
):
    results = [read_corpus_table(spark, medium_tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], medium_tables), name))
    for input_df, output_df in zip(results, results[1:-1]):
        assert output_df.dtypes == input_df.dtypes and set(output_df.collect()) < set(
            input_df.collect()
        )

    _, accepted, exact_deduped, near_deduped, mixed = (
        dict(collect_texts(docs)) for docs in results[:-1]
    )
    label_matches = [
        (label["doc_id"] in accepted) == label["quality"]
        for label in read_rows(medium_tables, "labels")
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)
    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in sorted(accepted.items())}.values()
    )
    assert set(near_deduped) == {
        row[2] for row in expected_components(list(exact_deduped.items()), 5, 0.8)
    }
    assert 0.4 < len(mixed) / len(near_deduped) < 0.6

    chunks = corpus_pipeline.run(spark, medium_tables).collect()
    assert_same_rows(chunks, results[-1].collect())
    assert {chunk.doc_id for chunk in chunks} == set(mixed) and max(
        sequence_lengths(chunks)
    ) <= 4096


@pytest.mark.parametrize("tables", ["awkward_corpus", "blank_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_corpora(spark, request, tables, tokenizer_folder):
    chunks = corpus_pipeline.run(spark, request.getfixturevalue(tables)).collect()
    assert bool(sequence_lengths(chunks)) == (tables == "awkward_corpus")


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_filter", []),
        ("exact_dedup", [1]),
        ("near_dedup", [None, None, 1]),
        ("packing", [None, None, 1]),
    ],
)
def test_stage_treats_null_text_as_empty(
    spark, blank_corpus, tokenizer_folder, name, ids
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, blank_corpus), blank_corpus
    )
    assert_same_rows(result_df.select("doc_id").collect(), zip(ids))


def cut_repeats(spark, docs, tables):
    return remove_repeats(docs)


@pytest.mark.parametrize("stage", [*dict(corpus_pipeline.STAGES).values(), cut_repeats])
def test_stage_is_deterministic_under_task_retries_and_repartitioning(
    spark, awkward_corpus, tokenizer_folder, stage
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise OSError("made-up outage")

    docs = read_documents(spark, awkward_corpus)
    struct_df = docs.repartition(5, "text").selectExpr("struct(*) AS row")
    flaky_df = struct_df.mapInArrow(fail_first_attempt, struct_df.schema).select(
        "row.*"
    )
    assert_same_rows(
        stage(spark, flaky_df, awkward_corpus).collect(),
        stage(spark, docs, awkward_corpus).collect(),
    )
