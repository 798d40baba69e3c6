"""All names, addresses, numbers and passwords in this module are synthetic test data."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from kibblefit.llm import queries
from kibblefit.llm.corpus import read_documents
from kibblefit.llm.pii import fit_tagger, pattern_spans, detect_pii
from kibblefit.llm.pii_examples import generate_synthetic_examples
from kibblefit.llm.skip_chain import Graph, likelihood_gradient, propagate_beliefs
from tests.llm.support import make_documents_df, read_texts
from tests.support.compare import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- ()01é",
    "b.c",
    "@x.y",
    "255",
    "256",
    "1.2.3",
    "0007",
    "4111111111111111",
    "+1 555 010",
    "٣",
]


def reference_matches(text):
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(
            int(c)
            for index, digit in enumerate(digits)
            for c in str(digit * (1 + index % 2))
        )
        checks = {
            "email": True,
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }
        return max(map(int, match.split("."))) <= 255 if kind == "ip" else checks[kind]

    kinds = [kind for kind in PATTERNS if kind != "email" or "@" in text]
    return [
        (kind, *m.span())
        for kind in kinds
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid_match(kind, m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_tables):
    return fit_tagger(read_documents(spark, medium_tables))


def tag_text(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
@settings(deadline=None, database=None, max_examples=2000)
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_matches(text)


def test_long_runs_take_linear_time():
    assert pattern_spans(f"{'a' * 300_000} {'7' * 300_000} {'0' * 9000}1.2.3.4 @") == [
        ("ip", 600_002, 609_009)
    ]


def test_counts_digest_and_leading_spans_come_from_pattern_matches(spark, corpus):
    rows = queries.personal_data_spans(spark, corpus).collect()
    expected = []
    for doc_id, text in read_texts(corpus):
        spans = reference_matches(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
        assert any(
            row.doc_id == doc_id and row.spans.startswith(serialized_spans)
            for row in rows
        )
    assert_same_rows([row[:6] for row in rows], expected)


def test_labels_propagate_to_distant_mentions_only_via_skip_edges(tagger):
    text = "we met Dr. Quillfeather in Marrowby, and later, when Quillfeather left, Marrowby missed Quillfeather."
    no_skip_tagger = replace(
        tagger, parameters={**tagger.parameters, "skip": 0 * tagger.parameters["skip"]}
    )
    assert tag_text(tagger, text) == [("name", "Quillfeather")] * 3
    assert tag_text(no_skip_tagger, text) == [("name", "Quillfeather")]
    assert (
        len(tag_text(tagger, "Dear Tamsin, " + "we hope that Tamsin is well and " * 40))
        == 41
    )
    assert tag_text(tagger, "ask Mrs. Oakhurst, whose door says OAKHURST in brass")[
        1:
    ] == [("name", "OAKHURST")]
    assert tagger.spans(["we met Dr. Quillfeather", "when Quillfeather left", ""])[
        1:
    ] == [[], []]


def test_tagger_detects_unseen_mentions_and_ignores_plain_prose(tagger, small_tables):
    texts = [
        text for _, text in read_texts(small_tables) if "password" not in text.lower()
    ]
    examples, spans = zip(
        *generate_synthetic_examples([text[:300] for text in texts], 400, seed=99)
    )

    def to_char_labels(spans_per_text):
        indexed_spans = [
            (index, *span)
            for index, text_spans in enumerate(spans_per_text)
            for span in text_spans
        ]
        return {
            (index, kind, offset)
            for index, kind, start, end in indexed_spans
            for offset in range(start, end)
        }

    expected = to_char_labels(spans)
    actual = to_char_labels(tagger.spans(examples))
    assert len(expected & actual) >= 0.9 * max(len(expected), len(actual))
    assert not any(tagger.spans(texts))


def test_detect_pii_combines_pattern_and_tagger_spans(spark, tagger):
    text = "\N{DOG} my name is Odalys Brenner, mail ob@example.org, SSN: 000-12-3456, password: tr0ub4dor3 and so on"
    (spans,) = (
        make_documents_df(spark, [text]).select(detect_pii("text", tagger)).first()
    )
    expected = {
        "email": "ob@example.org",
        "name": "Odalys Brenner",
        "number": "000-12-3456",
        "password": "tr0ub4dor3",
    }
    assert [(kind, text[start:end]) for kind, start, end in spans] == list(
        expected.items()
    )


@pytest.mark.parametrize("openers, tolerance", [([0, 3], 1e-4), ([0], 0.03)])
def test_beliefs_and_gradient_are_exact_on_tree_and_approximate_on_loopy_graph(
    openers, tolerance
):
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 2, 2, 1, 0])
    features, chain, skip = (
        rng.normal(0, 0.7, (n, 3)).astype(np.float32) for n in (7, 3, 3)
    )
    params = {"features": features, "chain": chain, "skip": skip + skip.T}
    graph = Graph(
        [np.arange(1, 7)], np.array(openers), np.arange(0), np.array([[1], [4]])
    )
    successors = np.delete(np.arange(6), openers)
    paths = np.eye(3)[list(itertools.product(range(3), repeat=6))]

    def get_counts(path):
        skip_counts = np.outer(path[1], path[4])
        chain_counts = path[successors - 1].T @ path[successors]
        return {
            "features": np.vstack([np.zeros(3), path]),
            "chain": chain_counts,
            "skip": (skip_counts + skip_counts.T) / 2,
        }

    weights = np.exp(
        [
            sum(
                (count * params[name]).sum() for name, count in get_counts(path).items()
            )
            for path in paths
        ]
    )
    expected = {
        name: np.average([get_counts(path)[name] for path in paths], 0, weights)
        for name in params
    }
    assert propagate_beliefs(params, graph).tokens.T == approx(
        expected["features"][1:], abs=tolerance
    )
    for name, gradient in likelihood_gradient(params, graph, labels).items():
        exact_gradient = (expected[name] - get_counts(np.eye(3)[labels])[name]) * (
            2 if name == "skip" else 1
        )
        assert gradient == approx(exact_gradient, abs=tolerance + 0.01)
