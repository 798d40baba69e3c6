import numpy as np
import pandas as pd
import pytest
from pytest import approx

from kibblefit.llm import queries
from kibblefit.llm.mixing import sample_to_targets
from kibblefit.session import BROADCAST_BYTES
from tests.llm.support import read_texts
from tests.support.compare import assert_same_rows
from tests.support.sessions import settings

TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 2, "fr": 1},
    "topic": 0.0,
}


@pytest.fixture(scope="module")
def lopsided(spark):
    rng, n_rows = np.random.default_rng(0), 30_000
    source = rng.choice(["web", "books", None], n_rows, p=[0.7, 0.18, 0.12])
    lang = np.where(
        rng.random(n_rows) < np.where(source == "web", 0.2, 0.5), "fr", "en"
    )
    columns = {
        "source": source,
        "lang": lang,
        "topic": rng.choice(3, n_rows, p=[0.5, 0.3, 0.2]),
    }
    n_tokens = rng.integers(0, np.where(source == "books", 300, 100))
    return spark.createDataFrame(
        pd.DataFrame(
            {"doc_id": range(n_rows), "n_tokens": n_tokens, "kept": "?", **columns}
        )
    )


def sum_tokens_by(mixture_pdf, margin, weight):
    return (
        (mixture_pdf["n_tokens"] * weight)
        .groupby(mixture_pdf[margin].astype(str))
        .sum()
    )


def test_expected_and_sampled_tokens_match_target_marginals(lopsided):
    mixture_pdf = sample_to_targets(lopsided, TARGETS, token_share=0.3).toPandas()
    budget = 0.3 * mixture_pdf["n_tokens"].sum()
    assert mixture_pdf["probability"].max() == 1
    for margin, shares in {
        "source": [0.2, 0.3, 0.5],
        "lang": [2 / 3, 1 / 3],
        "topic": [1 / 3] * 3,
    }.items():
        assert list(
            sum_tokens_by(mixture_pdf, margin, mixture_pdf["probability"]) / budget
        ) == approx(shares, rel=1e-4)
        assert list(
            sum_tokens_by(mixture_pdf, margin, mixture_pdf["kept"]) / budget
        ) == approx(shares, rel=0.06)


def test_drops_unweighted_categories_and_fully_keeps_undersized_ones(lopsided):
    mixture_pdf = sample_to_targets(
        lopsided, {"source": {"web": 1, None: 1, "absent": 9}}, token_share=0.5
    ).toPandas()
    available_tokens = sum_tokens_by(mixture_pdf, "source", 1)
    expected_tokens = sum_tokens_by(mixture_pdf, "source", mixture_pdf["probability"])
    assert dict(expected_tokens) == approx(
        {
            "None": available_tokens["None"],
            "books": 0,
            "web": available_tokens.sum() / 4,
        }
    )


def test_distributed_raking_matches_local_raking_regardless_of_partitioning(
    spark, lopsided
):
    local_rows = (
        sample_to_targets(lopsided, TARGETS, 0.3, max_sweeps=2)
        .where("doc_id < 500")
        .collect()
    )
    with settings(spark, {BROADCAST_BYTES: "0"}):
        distributed_rows = (
            sample_to_targets(lopsided.repartition(7), TARGETS, 0.3, max_sweeps=2)
            .where("doc_id < 500")
            .collect()
        )
    assert_same_rows(distributed_rows, local_rows)


def test_every_document_gets_a_sampling_probability(spark, corpus):
    rows = queries.source_mixture(spark, corpus).collect()
    expected = [(doc_id, not text.split()) for doc_id, text in read_texts(corpus)]
    assert_same_rows([(row.doc_id, row.n_tokens == 0) for row in rows], expected)
    assert all(
        0 <= row.probability <= 1 and row.kept is not None and 0 <= row.topic < 8
        for row in rows
    )


def test_sample_corpus_is_raked_to_square_root_of_token_shares(
    spark, medium_tables, tokenizer_folder
):
    mixture_pdf = queries.source_mixture(spark, medium_tables).toPandas()
    for margin in ("source", "lang", "topic"):
        weights = sum_tokens_by(mixture_pdf, margin, 1) ** 0.5
        targets = weights / weights.sum() * mixture_pdf["n_tokens"].sum() / 2
        assert list(
            sum_tokens_by(mixture_pdf, margin, mixture_pdf["probability"])
        ) == approx(list(targets), rel=1e-3)
