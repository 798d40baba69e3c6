import zlib

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from kibblefit.llm import queries
from kibblefit.llm.quality import QualityModel, non_negative_risk, extract_text_features
from tests.llm.support import read_texts, write_corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_all_documents_are_scored_and_blank_documents_score_zero(spark, corpus):
    rows = queries.quality_scores(spark, corpus).collect()
    texts = read_texts(corpus)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, is_held_out(doc_id)) for doc_id, _ in texts],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert {row.doc_id for row in rows if row.score == 0} >= {
        doc_id for doc_id, text in texts if not text.split()
    }


def test_classifier_generalizes_without_negative_labels(spark, medium_tables, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_tables, "labels")
    }
    rows = queries.quality_scores(spark, medium_tables).collect()
    assert (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == 1
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 0]) <= 0.05
    )

    # Check for leakage: scores must not depend on negative labels, held-out labels, language or source.
    docs = [
        {**doc, "lang": None, "source": None}
        for doc in read_rows(medium_tables, "documents")
    ]
    positives = [
        {"doc_id": doc_id, "quality": 1}
        for doc_id, label in labels.items()
        if label != is_held_out(doc_id)
    ]
    assert_same_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, docs[::-1], positives)
        ).collect(),
        rows,
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_class_prior_and_decision_boundary_from_mixture(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(5000) < prior
    positives = rng.normal(size=(2000, 3))
    unlabelled = rng.normal(size=(5000, 3)) - np.outer(~is_positive, [4, 3, 0])
    model = QualityModel.from_features(positives, unlabelled)
    assert model.prior == approx(prior, abs=0.04)
    assert np.mean((unlabelled @ model.weights + model.bias > 0) == is_positive) > 0.96


@pytest.mark.parametrize("prior, bad_class_term_counts", [(0.3, True), (0.9, False)])
def test_risk_gradient_is_correct_and_negative_class_term_is_clamped_at_zero(
    prior, bad_class_term_counts
):
    positives = np.array([[2.0], [1.0]])
    unlabelled = np.array([[1.5], [-2.0]])

    def compute_risk(weight):
        return non_negative_risk(
            {"weights": np.array([weight]), "bias": 0.0}, positives, unlabelled, prior
        )

    assert compute_risk(1)[1]["weights"] == approx(
        (compute_risk(1.001)[0] - compute_risk(0.999)[0]) / 0.002, abs=1e-4
    )
    assert (
        compute_risk(1)[0] != approx(prior * np.log1p(np.exp(-positives)).mean())
    ) == bad_class_term_counts


@pytest.mark.parametrize("error", [-0.04, 0.03])
def test_small_positive_cluster_near_negatives_is_robust_to_prior_error(error):
    rng = np.random.default_rng(0)
    means = np.array([0, 3, 6])
    proportions = np.array([0.85, 0.03, 0.12])
    positives = rng.normal(
        rng.choice(means[:2], (3000, 1), p=proportions[:2] / 0.88), 0.2
    )
    unlabelled = rng.normal(rng.choice(means, (6000, 1), p=proportions), 0.2)
    model = QualityModel.from_features(positives, unlabelled, prior=0.88 + error)
    assert (means * model.weights + model.bias > 0).tolist() == [True, True, False]


def test_features_use_full_text_and_are_independent_of_batching():
    texts = [
        "one two three one two",
        "",
        "one one",
        "two",
        "fine words " * 5000,
        "fine words " * 5000 + "!!!",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    assert not np.array_equal(batch_features[-2], batch_features[-1])
