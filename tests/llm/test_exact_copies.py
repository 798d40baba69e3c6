import hashlib
import random

import pytest

from kibblefit.llm import queries
from kibblefit.llm.corpus import read_documents
from kibblefit.llm.exact_copies import (
    build_chunk_recipes,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import make_documents_df, random_text, read_texts
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_query_plan


def expected_groups(rows):
    for index, (doc_id, text) in enumerate(rows):
        duplicate_ids = [
            other_id for other_id, other_text in rows if other_text == text
        ]
        keep_id = max(set(duplicate_ids) - {None}, default=None)
        is_kept = doc_id == keep_id and rows.index((doc_id, text)) == index
        yield doc_id, keep_id, len(duplicate_ids), is_kept, hashlib.sha256(
            text.encode()
        ).hexdigest()


def test_groups_documents_with_identical_text(spark, corpus):
    assert_same_rows(
        queries.exact_copy_groups(spark, corpus).collect(),
        expected_groups(read_texts(corpus)),
    )


def test_handles_chunk_fingerprint_collisions(spark, awkward_corpus, large_scale_plans):
    result_df = find_exact_duplicates(
        read_documents(spark, awkward_corpus), clauses_per_chunk=4, fingerprint_bits=3
    )
    assert_same_rows(
        result_df.drop("text_key").collect(),
        expected_groups(read_texts(awkward_corpus)),
    )


@pytest.mark.parametrize("clauses_per_chunk", [1, 16])
def test_chunks_are_bounded_and_reconstruct_original_text(
    spark, awkward_corpus, clauses_per_chunk
):
    texts = [text for _, text in read_texts(awkward_corpus)] + [
        "y" * 200_000,
        "." * 500,
        "\N{DOG}" * 700,
    ]
    reconstructed = [""] * len(texts)
    for doc_id, _, chunk in sorted(
        split_into_chunks(make_documents_df(spark, texts), clauses_per_chunk).collect()
    ):
        assert len(chunk) < 40_000
        reconstructed[doc_id] += chunk
    assert reconstructed == texts


def test_insertion_changes_only_the_containing_chunk(spark):
    text = random_text(random.Random(0), 3000)
    original, edited = (
        row.recipe
        for row in sorted(
            build_chunk_recipes(
                make_documents_df(spark, [text, "Now " + text])
            ).collect()
        )
    )
    assert (
        len(original) > 10 and original[0] != edited[0] and original[1:] == edited[1:]
    )


def test_texts_with_reordered_or_repeated_chunks_are_not_duplicates(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ["a.b.", "b.a.", "a.b.b.", "a.b."]),
        clauses_per_chunk=1,
    )
    assert [row.keep_id for row in sorted(result_df.collect())] == [3, 1, 2, 3]


def test_deduplication_keeps_one_complete_row_per_text(spark, awkward_corpus):
    docs_df = read_documents(spark, awkward_corpus)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and set(rows) <= set(
        docs_df.collect()
    )
    assert sorted(row.text or "" for row in rows) == sorted(
        {text for _, text in read_texts(awkward_corpus)}
    )


def test_plan_has_no_python_udfs_and_splits_text_once(spark, small_tables):
    plan = get_query_plan(build_chunk_recipes(read_documents(spark, small_tables)))
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("regexp_extract_all") == 1
    )
