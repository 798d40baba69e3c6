"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text with no negatives.

Unlabelled text is a mixture of positive (good) and negative (bad) documents, and the positive fraction is the class
prior. The negative-class risk is therefore the risk on unlabelled text minus the prior-weighted risk on trusted
documents. The estimate is unbiased, but overfitting can drive it below zero, so it is clipped at zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import (
    get_bytes_and_offsets,
    get_items_and_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
    segment_sums,
    make_text_udf,
)
from kibblefit.llm.corpus import lowest, select_texts, uniform
from kibblefit.llm.training import Parameters, adam, sigmoid
from kibblefit.operators.blocks import matrix_to_list_array

# Character classes whose fractions of a text are features. Lowercase and non-ASCII letters make up the remainder.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "|",
    "#$%&*^~",
    "<>{}[]\\/=_",
)
_N_FEATURES = len(_CHARACTER_KINDS) + 5
_SHORT_WORD_BYTES = 3

_STEPS, _RATE, _DECAY = 300, 0.1, 1e-5
_PRIOR_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :func:`extract_text_features`, and the class prior that it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        *,
        prior: float | None = None,
        max_rows: int = 20_000,
        seed: int = 0,
    ) -> QualityModel:
        """Fit on ``docs`` as unlabelled text, using those whose doc_id is in ``trusted`` as positives.

        At most ``max_rows`` of each set are sampled by a hash of doc_id. Each id counts once, and a null id is never
        trusted. The ``prior`` is estimated unless given. If there are no trusted documents, e.g. for an empty table,
        training is skipped and every text that contains words scores 0.5.
        """
        texts = select_texts(docs)
        priority = uniform(seed, "doc_id")
        matched_ids = texts.select("doc_id").join(
            trusted.select("doc_id"), "doc_id", "semi"
        )
        trusted_ids = lowest(matched_ids, priority, max_rows)
        positives = _collect_features(
            texts.join(F.broadcast(trusted_ids), "doc_id")
            .groupBy("doc_id")
            .agg(F.min("text"))
        )
        if not len(positives):
            return cls(np.zeros(_N_FEATURES), 0.0, 0.5)
        return cls.from_features(
            positives, _collect_features(lowest(texts, priority, max_rows)), prior
        )

    @classmethod
    def from_features(
        cls, positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
    ) -> QualityModel:
        mean = unlabelled.mean(axis=0)
        scale = np.maximum(unlabelled.std(axis=0), 0.1)
        positives, unlabelled = (positives - mean) / scale, (unlabelled - mean) / scale
        prior = estimate_prior(positives, unlabelled) if prior is None else prior
        initial = _fit_ranking_model(positives, unlabelled)
        fitted = adam(
            initial,
            lambda model: non_negative_risk(model, positives, unlabelled, prior)[1],
            _STEPS,
            _RATE,
        )
        weights = fitted["weights"] / scale
        return cls(weights, float(fitted["bias"] - weights @ mean), prior)

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where higher is more likely good. It depends only on the full text.

        A null text or one without words scores 0. Identical texts and duplicate rows get the same score.
        """

        def score_block(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            return pa.array(
                sigmoid((features * self.weights).sum(axis=1) + self.bias)
                * (features[:, -1] > 0)
            )

        return make_text_udf(score_block, "double")(text)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic features per text: character class, short word and repetition ratios, and length."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_to_kind = np.zeros(256, np.uint8)
    n_kinds = len(_CHARACTER_KINDS) + 1
    for kind, characters in enumerate(_CHARACTER_KINDS, 1):
        byte_to_kind[list(characters.encode())] = kind
    kind_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_kinds + byte_to_kind[data],
        minlength=len(texts) * n_kinds,
    )
    character_ratios = (
        kind_counts.reshape(-1, n_kinds)[:, 1:]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_word_keys = (
        offsets_to_parent_indices(words.offsets) * len(words.distinct) + words.codes
    )
    padded_codes = np.append(words.codes, 0)
    padded_codes[words.offsets] = len(words.distinct)
    word_masks = (
        words.lengths()[words.codes] <= _SHORT_WORD_BYTES,
        ~run_start_mask(text_word_keys),
        ~run_start_mask(np.sort(text_word_keys)),
        ~run_start_mask(
            np.sort(text_word_keys * (len(words.distinct) + 1) + padded_codes[1:])
        ),
    )
    word_ratios = np.column_stack(
        [
            segment_sums(mask, words.offsets) / np.maximum(n_words, 1)
            for mask in word_masks
        ]
    )
    return np.column_stack(
        [np.sqrt(character_ratios), word_ratios, n_words / (n_words + 20)]
    )


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in unlabelled text using best-bin estimation (Garg et al., 2021).

    Above a high enough threshold nearly all documents are positive, so the fraction of unlabelled text above it is the
    prior times that of trusted text. Scores are out-of-fold, and the threshold minimises the upper confidence bound.
    """
    if min(len(positives), len(unlabelled)) < _PRIOR_FOLDS:
        return 0.5
    positive_scores = np.empty(len(positives))
    unlabelled_scores = np.empty(len(unlabelled))
    for fold in (slice(offset, None, _PRIOR_FOLDS) for offset in range(_PRIOR_FOLDS)):
        model = _fit_ranking_model(
            np.delete(positives, fold, axis=0), np.delete(unlabelled, fold, axis=0)
        )
        positive_scores[fold], unlabelled_scores[fold] = _margins(
            model, positives[fold]
        ), _margins(model, unlabelled[fold])
    thresholds = np.sort(positive_scores)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(positives)
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        unlabelled
    )
    error_bound = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * n)) for n in (len(positives), len(unlabelled))
    )
    best = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best] / positive_tail[best], 1))


def non_negative_risk(
    model: Parameters, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, Parameters]:
    """Return the non-negative PU risk and its gradient.

    False positives incur the sigmoid loss, which is bounded, so an error in the prior has little effect.
    False negatives incur the logistic loss, which is unbounded, so the model cannot ignore any kind of trusted document.
    """
    margins = _margins(model, positives)
    positive_probs = sigmoid(margins)
    unlabelled_probs = sigmoid(_margins(model, unlabelled))
    positive_risk = prior * np.logaddexp(0, -margins).mean()
    negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
    is_unclipped = negative_risk > 0
    margin_grads = prior * (positive_probs - 1) * (
        1 + is_unclipped * positive_probs
    ), is_unclipped * unlabelled_probs * (1 - unlabelled_probs)
    return positive_risk + is_unclipped * negative_risk, _gradient(
        model, positives, unlabelled, *margin_grads
    )


def _fit_ranking_model(positives: np.ndarray, unlabelled: np.ndarray) -> Parameters:
    """Fit a logistic regression of trusted against unlabelled text. It ranks documents well but is not calibrated."""

    def gradient(model: Parameters) -> Parameters:
        margin_grads = sigmoid(_margins(model, positives)) - 1, sigmoid(
            _margins(model, unlabelled)
        )
        return _gradient(model, positives, unlabelled, *margin_grads)

    return adam(
        {"weights": np.zeros(positives.shape[1]), "bias": np.zeros(())},
        gradient,
        _STEPS,
        _RATE,
    )


def _margins(model: Parameters, features: np.ndarray) -> np.ndarray:
    return features @ model["weights"] + model["bias"]


def _gradient(
    model: Parameters,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    positive_grads: np.ndarray,
    unlabelled_grads: np.ndarray,
) -> Parameters:
    """Return the gradient of the two mean losses plus weight decay, given the loss derivative at each margin."""
    weights = (
        positive_grads @ positives / len(positives)
        + unlabelled_grads @ unlabelled / len(unlabelled)
        + _DECAY * model["weights"]
    )
    return {"weights": weights, "bias": positive_grads.mean() + unlabelled_grads.mean()}


def _collect_features(sample: DataFrame) -> np.ndarray:
    """Collect the features of a bounded (doc_id, text) sample, sorted by doc_id. The texts stay on the executors."""
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
    )
    table = (
        sample.toDF("doc_id", "text")
        .select("doc_id", features_udf("text").alias("features"))
        .toArrow()
    )
    return get_items_and_offsets(table.sort_by("doc_id")["features"].combine_chunks())[
        0
    ].reshape(-1, _N_FEATURES)
