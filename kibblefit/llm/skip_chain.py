"""A skip-chain conditional random field (CRF) for token tagging (Sutton and McCallum, 2004).

In addition to the linear chain between adjacent tokens, skip edges with their own potential connect distant mentions
of the same distinctive token within a text, matched case-insensitively. A name introduced by a cue word is therefore
also recognised where it appears without one. Skip edges create cycles, so marginals are approximated by loopy belief
propagation with synchronous message updates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from kibblefit.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from kibblefit.llm.training import Parameters, adam, softmax

Span = tuple[str, int, int]

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_CODE_POINTS = 0x10000
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# A token's case encodes its character classes and whether it starts with an uppercase letter. Its shape also encodes
# its length class and whether it follows the previous token without whitespace.
_N_CASES = 16
_LENGTH_CLASS = np.array([0, 0, 1, 1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 3])
_N_SHAPES = _N_CASES * 4 * 2

# Word id 0 is reserved for padding outside the text boundaries.
_UNKNOWN, _N_SPECIAL_WORDS = 1, 2
_NO_FEATURE = 0
_CONTEXT_SIZE = 3
_WORDS_AFTER_CUE = 2
_PROPAGATION_ROUNDS = 8
_COMMONEST_WORDS = 40
_MIN_CUE_COUNT = 16
_MIN_CUE_SHARE = 0.5
_EXAMPLES_PER_STEP, _RATE, _DECAY = 128, 0.2, 2e-3


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. A token is an alphanumeric run, a single symbol or a newline."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray


class Vocabulary(NamedTuple):
    """Sorted word hashes plus a trailing sentinel, and a mask of cues: alphanumeric words that often precede a span."""

    words: np.ndarray
    is_cue: np.ndarray


class Graph(NamedTuple):
    """Per-token feature ids, indices of tokens that start a text or follow a cue, and skip edge endpoints."""

    features: list[np.ndarray]
    openers: np.ndarray
    cued: np.ndarray
    skips: np.ndarray


class Beliefs(NamedTuple):
    """Token marginals and each edge endpoint's belief excluding that edge's message, all shaped (label, item)."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lexer:
    """Character class and lowercase tables for the Basic Multilingual Plane. Other characters count as symbols."""

    kinds: np.ndarray
    folded: np.ndarray

    @classmethod
    def for_unicode(cls) -> Lexer:
        characters = [chr(code_point) for code_point in range(_CODE_POINTS)]
        checks = {
            _SPACE: re.compile(r"[^\S\n]").match,
            _DIGIT: str.isdigit,
            _UPPER: str.isupper,
            _LOWER: str.isalpha,
        }
        kinds = np.select(
            [np.fromiter(map(check, characters), bool) for check in checks.values()],
            list(checks),
            _MARK,
        )
        return cls(
            kinds.astype(np.uint8),
            np.array([ord(c.lower()[0]) for c in characters], np.uint16),
        )

    def tokens(self, texts: Sequence[str]) -> Tokens:
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.int32
        ).astype(np.int64)
        kinds = self.kinds.take(code_points, mode="clip")
        in_word = (kinds & (_MARK - 1)) > 0
        in_token = kinds > 0
        breaks = ~(in_word[1:] & in_word[:-1])
        start = np.flatnonzero(breaks & in_token[1:]) + 1
        end = np.flatnonzero(breaks & in_token[:-1]) + 1
        # Hash each token by summing per-character hashes of (character, previous character, position in token).
        folded = self.folded.take(code_points, mode="clip") * in_token
        terms = (folded[1:].astype(np.int64) << 16 | folded[:-1] * ~breaks)[
            in_token[1:]
        ]
        terms = (terms | concat_ranges(0, end - start) << 32).view(
            np.uint64
        ) * _HASH_MULTIPLIER
        hashes = np.diff(
            np.append(
                np.uint64(0), np.cumsum((terms ^ terms >> 32) * _HASH_MULTIPLIER)
            )[lengths_to_offsets(end - start)]
        )
        case = (
            np.bitwise_or.reduceat(kinds, start) & (_MARK - 1)
            | (kinds[start] == _UPPER) * 8
        )
        form = _LENGTH_CLASS.take(end - start, mode="clip") * 2 + in_token[start - 1]
        offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        text_idx = offsets_to_parent_indices(np.searchsorted(start, offsets))
        return Tokens(
            text_idx,
            start - offsets[text_idx],
            end - offsets[text_idx],
            hashes,
            form * _N_CASES + case,
        )


@dataclass(frozen=True)
class SkipChainTagger:
    """Skip-chain CRF span tagger. Label 0 means outside any span, and label ``i`` maps to ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    lexer: Lexer
    vocabulary: Vocabulary
    parameters: Parameters

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], n_steps: int = 288
    ) -> SkipChainTagger:
        """Maximise the likelihood of the labelled spans, approximating marginals with loopy belief propagation."""
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        lexer = Lexer.for_unicode()
        tokens = lexer.tokens([text for text, _ in examples])
        vocabulary = _build_vocabulary(
            tokens, _spans_to_labels(tokens, [spans for _, spans in examples], kinds)
        )
        batches = []
        for offset in range(0, len(examples), _EXAMPLES_PER_STEP):
            texts, spans = zip(*examples[offset : offset + _EXAMPLES_PER_STEP])
            tokens = lexer.tokens(texts)
            batches.append(
                (
                    build_graph(tokens, vocabulary),
                    _spans_to_labels(tokens, spans, kinds),
                )
            )
        n_labels = len(kinds) + 1
        batch_iter = cycle(batches)
        shapes = {
            "features": (_n_features(vocabulary), n_labels),
            "chain": (n_labels,) * 2,
            "skip": (n_labels,) * 2,
        }
        initial_params = {
            name: np.zeros(shape, np.float32) for name, shape in shapes.items()
        }
        fitted = adam(
            initial_params,
            lambda params: likelihood_gradient(params, *next(batch_iter)),
            n_steps,
            _RATE,
        )
        return cls(kinds, lexer, vocabulary, fitted)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans: runs of tokens predicted as one of ``kinds``, with code point offsets.

        Runs that neither follow a cue nor have a skip edge are dropped, since their only evidence is token shape.
        """
        tokens = self.lexer.tokens(texts)
        spans_by_text = [[] for _ in texts]
        if not len(tokens.text):
            return spans_by_text
        graph = build_graph(tokens, self.vocabulary)
        marginals = propagate_beliefs(self.parameters, graph).tokens
        candidates = np.flatnonzero(marginals[0] < 0.5)
        labels = np.zeros(len(tokens.text), np.int64)
        labels[candidates] = marginals[:, candidates].argmax(axis=0)
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(labels) | run_start_mask(tokens.text)),
            len(labels),
        )
        cued_or_linked = np.append(graph.cued, graph.skips)
        for run in np.unique(
            np.searchsorted(
                run_offsets, cued_or_linked[labels[cued_or_linked] > 0], "right"
            )
        ):
            first = run_offsets[run - 1]
            last = run_offsets[run] - 1
            span = (
                self.kinds[labels[first] - 1],
                int(tokens.start[first]),
                int(tokens.end[last]),
            )
            spans_by_text[tokens.text[first]].append(span)
        return spans_by_text


def build_graph(tokens: Tokens, vocabulary: Vocabulary) -> Graph:
    """Build the token features and skip edges of the CRF.

    Features pair a token's case with each word in its context window, and its shape with each neighbour's shape.
    A mention with a skip edge but no cue gets only its case feature: its context is noise that, summed over many
    mentions, would outweigh the cue.
    """
    vocab_idx = np.searchsorted(vocabulary.words[:-1], tokens.word)
    in_vocab = vocabulary.words[vocab_idx] == tokens.word
    word_ids = np.where(in_vocab, vocab_idx + _N_SPECIAL_WORDS, _UNKNOWN)
    case = tokens.shape % _N_CASES
    cued = _tokens_after_cues(
        tokens, np.flatnonzero(in_vocab & vocabulary.is_cue[vocab_idx])
    )
    skip_edges = _build_skip_edges(tokens, ~in_vocab, cued)
    # Pad between texts so that context windows do not cross text boundaries.
    positions = np.arange(len(word_ids)) + (tokens.text + 1) * _CONTEXT_SIZE
    words, shapes = np.zeros((2, positions.max(initial=0) + _CONTEXT_SIZE), np.int64)
    words[positions], shapes[positions] = word_ids * _N_CASES, tokens.shape * _N_SHAPES
    features, feature_offset = [], _N_CASES
    for shift in range(-_CONTEXT_SIZE, 2):
        features.append(words[positions + shift] + case + feature_offset)
        feature_offset += (len(vocabulary.words) + _N_SPECIAL_WORDS) * _N_CASES
    for shift in (-1, 1):
        features.append(shapes[positions + shift] + tokens.shape + feature_offset)
        feature_offset += _N_SHAPES**2
    uncued_mentions = np.setdiff1d(skip_edges, cued)
    for feature in features:
        feature[uncued_mentions] = _NO_FEATURE
    features[0][uncued_mentions] = case[uncued_mentions]
    return Graph(
        features, np.flatnonzero(run_start_mask(tokens.text)), cued, skip_edges
    )


def propagate_beliefs(
    parameters: Parameters, graph: Graph, n_iterations: int = _PROPAGATION_ROUNDS
) -> Beliefs:
    """Run sum-product message passing. A fixed iteration count keeps each text's result independent of its batch."""
    scores = sum(
        parameters["features"].take(feature, axis=0) for feature in graph.features
    )
    unary = softmax(np.ascontiguousarray(scores.T)) + np.float32(1e-12)
    chain_potential = np.exp(parameters["chain"])
    skip_potential = np.exp(parameters["skip"])
    skip_nodes, endpoints = np.unique(graph.skips, return_inverse=True)
    endpoints, log_unary = endpoints.reshape(graph.skips.shape), np.log(
        unary[:, skip_nodes]
    )
    local, forward, backward = unary, np.ones_like(unary), np.ones_like(unary)
    # Incoming message at each endpoint of each skip edge, in log space.
    skip_messages = np.zeros((len(unary), *endpoints.shape), np.float32)
    log_local = log_unary

    def compute_endpoint_beliefs() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        log_beliefs = log_local + np.log(
            forward[:, skip_nodes] * backward[:, skip_nodes]
        )
        return (
            (local * forward)[:, :-1],
            (local * backward)[:, 1:],
            softmax(log_beliefs[:, endpoints] - skip_messages),
        )

    for _ in range(n_iterations):
        left_ends, right_ends, skip_ends = compute_endpoint_beliefs()
        np.matmul(chain_potential.T, left_ends, out=forward[:, 1:])
        np.matmul(chain_potential, right_ends, out=backward[:, :-1])
        forward[:, graph.openers] = backward[:, graph.openers - 1] = 1
        forward /= forward.sum(axis=0)
        backward /= backward.sum(axis=0)
        skip_messages = np.log(np.tensordot(skip_potential, skip_ends, 1))[:, ::-1]
        message_sums = [
            np.bincount(endpoints.ravel(), row.ravel(), len(skip_nodes))
            for row in skip_messages
        ]
        log_local = log_unary + np.array(message_sums, np.float32)
        local[:, skip_nodes] = softmax(log_local)

    left_ends, right_ends, skip_ends = compute_endpoint_beliefs()
    marginals = local * forward * backward
    return Beliefs(
        marginals / marginals.sum(axis=0),
        (left_ends, right_ends),
        (skip_ends[:, 0], skip_ends[:, 1]),
    )


def likelihood_gradient(
    parameters: Parameters, graph: Graph, labels: np.ndarray
) -> Parameters:
    """Return the negative log-likelihood gradient (expected minus observed feature counts) plus weight decay."""
    beliefs = propagate_beliefs(parameters, graph)
    one_hot = np.eye(len(beliefs.tokens), dtype=np.float32)[:, labels]
    left_idx = np.delete(np.arange(len(labels)), graph.openers) - 1

    def edge_gradient(
        name: str, end_beliefs: Sequence[np.ndarray], src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        potential, (src_belief, dst_belief) = np.exp(parameters[name]), end_beliefs
        expected = potential * (
            (src_belief / (src_belief * (potential @ dst_belief)).sum(axis=0))
            @ dst_belief.T
        )
        return expected - one_hot[:, src] @ one_hot[:, dst].T

    skip_gradient = edge_gradient("skip", beliefs.skip_ends, *graph.skips)
    features = np.concatenate(graph.features)
    n_features = len(parameters["features"])
    errors = np.tile(beliefs.tokens - one_hot, len(graph.features))
    gradients = {
        "features": np.stack(
            [np.bincount(features, row, n_features) for row in errors],
            1,
            dtype=np.float32,
        ),
        "chain": edge_gradient(
            "chain",
            [end[:, left_idx] for end in beliefs.chain_ends],
            left_idx,
            left_idx + 1,
        ),
        "skip": skip_gradient + skip_gradient.T,
    }
    gradients["features"][_NO_FEATURE] = 0
    return {
        name: gradient + _DECAY * parameters[name]
        for name, gradient in gradients.items()
    }


def _tokens_after_cues(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    """Return the indices of the tokens after each cue, through the second following word or the end of the text."""
    word_positions = (
        np.cumsum(tokens.shape // _N_CASES % 2 == 0) + tokens.text * _WORDS_AFTER_CUE
    )
    ends = np.searchsorted(
        word_positions, word_positions[cues] + _WORDS_AFTER_CUE, "right"
    )
    return np.unique(concat_ranges(cues + 1, ends - cues - 1))


def _build_skip_edges(
    tokens: Tokens, is_rare: np.ndarray, cued: np.ndarray
) -> np.ndarray:
    """Link mentions, within a text, of each rare multi-character token containing an uppercase letter or a digit.

    Consecutive repeats count as one mention. Mention ``r`` links to ``r`` with its lowest set bit cleared, giving one
    edge per mention and a short path to the root, which is a cued mention. Tokens that never follow a cue get no
    edges, since their mentions would only reinforce each other's labels without evidence.
    """
    words = np.flatnonzero(tokens.shape % _N_CASES)
    deduplicated = words[
        run_start_mask(tokens.word[words]) | run_start_mask(tokens.text[words])
    ]
    is_distinctive = (
        is_rare
        & (tokens.shape & (_UPPER | _DIGIT) > 0)
        & (tokens.end - tokens.start > 1)
    )
    mentions = deduplicated[is_distinctive[deduplicated]]
    is_cued = np.isin(mentions, cued)
    order = np.lexsort([~is_cued, tokens.text[mentions], tokens.word[mentions]])
    mentions = mentions[order]
    is_cued = is_cued[order]
    is_root = run_start_mask(tokens.word[mentions]) | run_start_mask(
        tokens.text[mentions]
    )
    root_idx = np.maximum.accumulate(np.arange(len(mentions)) * is_root)
    rank = np.arange(len(mentions)) - root_idx
    return np.array([mentions[root_idx + (rank & (rank - 1))], mentions])[
        :, is_cued[root_idx] & ~is_root
    ]


def _n_features(vocabulary: Vocabulary) -> int:
    return (
        _N_CASES
        + (_CONTEXT_SIZE + 2) * (len(vocabulary.words) + _N_SPECIAL_WORDS) * _N_CASES
        + 2 * _N_SHAPES**2
    )


def _build_vocabulary(tokens: Tokens, labels: np.ndarray) -> Vocabulary:
    """Build a vocabulary of the cues and the most frequent words. Weights for other words would only overfit."""
    words, codes, counts = np.unique(
        tokens.word, return_inverse=True, return_counts=True
    )
    before_span = (labels == 0) & np.any(
        [np.roll(labels, -shift) for shift in range(1, _CONTEXT_SIZE + 1)], axis=0
    )
    is_cue = np.bincount(codes, before_span) >= np.maximum(
        _MIN_CUE_COUNT, _MIN_CUE_SHARE * counts
    )
    selected = np.union1d(
        np.flatnonzero(is_cue), np.argsort(-counts, kind="stable")[:_COMMONEST_WORDS]
    )
    is_cue[codes[tokens.shape % _N_CASES == 0]] = False
    return Vocabulary(
        np.append(words[selected], np.uint64(0)), np.append(is_cue[selected], False)
    )


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.text), np.int64)
    offsets = np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for start, end, text_spans in zip(offsets, offsets[1:], spans):
        for kind, *bounds in text_spans:
            labels[
                slice(*(start + np.searchsorted(tokens.start[start:end], bounds)))
            ] = (kinds.index(kind) + 1)
    return labels
