import numpy as np
import pyarrow as pa
from pytest import approx

from kibblefit.llm import gru, queries
from kibblefit.llm.language import LanguageModel
from tests.llm.support import make_documents_df, write_corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def untrained():
    parameters = gru.init_parameters(
        n_hidden=4, n_labels=3, random=np.random.default_rng(0)
    )
    return {name: value.astype(float) for name, value in parameters.items()}


def test_backpropagation_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = untrained()
    symbols = rng.choice([0, 97, 255, gru.PAD], (7, 5))
    labels = rng.integers(0, 3, 5)
    loss, gradient = gru.loss_and_gradient(parameters, symbols, labels)
    true_label_probs = gru.label_probabilities(parameters, symbols)[
        labels, :, range(5)
    ].T
    assert loss == approx(-np.log(true_label_probs[symbols != gru.PAD]).mean())
    for name, value in parameters.items():
        delta = rng.normal(0, 1e-6, value.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient({**parameters, name: value + step}, symbols, labels)[
                0
            ]
            for step in (delta, -delta)
        )
        assert (gradient[name] * delta).sum() == approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=0
        )


def test_byte_labels_use_bidirectional_context():
    sequences = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    assert len(set(gru.label_probabilities(untrained(), sequences)[0, 1])) == 3


def test_pooling_uses_all_bytes_and_is_independent_of_batching():
    model = LanguageModel(("a", "b", "c"), untrained())
    texts = ["x" * 200_000, "x" * 200_000 + "é", "", "short"]
    batch_probs = model.pooled_probabilities(pa.array(texts))
    assert batch_probs == approx(
        np.vstack([model.pooled_probabilities(pa.array([text])) for text in texts])
    )
    assert (
        batch_probs.sum(axis=1) == approx([1, 1, 0, 1])
        and (batch_probs[0] != batch_probs[1]).all()
    )


def test_predicts_known_language_unless_document_has_no_letters(spark, corpus):
    docs = read_rows(corpus, "documents")
    rows = queries.document_languages(spark, corpus).collect()
    expected = [
        (doc["doc_id"], not any(map(str.isalpha, doc["text"] or ""))) for doc in docs
    ]
    assert_same_rows([(row.doc_id, row.lang_pred == "und") for row in rows], expected)
    assert {row.lang_pred for row in rows} <= {
        "und",
        *(doc["lang"] for doc in docs),
    } - {None}
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = read_rows(medium_tables, "documents")
    rows = queries.document_languages(spark, medium_tables).collect()
    predictions = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]] == doc["lang"]
                for doc in docs
                if doc["doc_id"] in predictions
            ]
        )
        >= 0.97
    )
    mislabeled_docs = [
        {**doc, "lang": "zz"} if doc["doc_id"] in predictions else doc for doc in docs
    ]
    assert_same_rows(
        queries.document_languages(
            spark, write_corpus(tmp_path, mislabeled_docs)
        ).collect(),
        rows,
        1e-5,
    )


def test_learns_rare_language_from_small_sample(spark):
    rows = [
        (
            n,
            *(
                ("ключ дом река " * 9, "ru")
                if n < 3
                else ("key house river " * 9, "en")
            ),
        )
        for n in range(900)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel.fit(docs_df, max_rows=20, n_steps=40)
    predicted_lang = model.identify("text")["lang"]
    texts = ["река", "river", "house " * 100 + "дом " * 400]
    assert dict(
        make_documents_df(spark, texts).select("doc_id", predicted_lang).collect()
    ) == {0: "ru", 1: "en", 2: "ru"}
    byte_labels = dict(
        make_documents_df(spark, [*texts, None])
        .select("doc_id", model.label_bytes("text"))
        .collect()
    )
    assert (
        byte_labels[0] == [1] * 8
        and byte_labels[3] == []
        and byte_labels[2][:500] + byte_labels[2][700:] == [0] * 500 + [1] * 2700
    )
