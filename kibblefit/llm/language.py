"""Language identification: a bidirectional GRU classifies each byte, and the probabilities are averaged per document.

Each text is split into consecutive windows that cover all of it. Windows from many texts are batched through the
network together, so a very long document uses no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    concat_ranges,
    make_text_udf,
)
from kibblefit.llm.corpus import lowest, random_passage, uniform
from kibblefit.llm.gru import (
    PAD,
    init_parameters,
    label_probabilities,
    loss_and_gradient,
)
from kibblefit.llm.training import Parameters, adam
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure

UNDETERMINED = "und"

_WINDOW, _LANES = 128, 1024
_TRAINING_WINDOW = 48
_TRAINING_LANES = 96
_RATE = 0.04
_EXCERPT_CHARS = 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_rows: int = 4096,
        n_hidden: int = 16,
        n_steps: int = 300,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the ``text`` and non-null ``lang`` of at most ``max_rows`` documents.

        Documents are sampled by a hash of doc_id, balanced across languages, and each contributes one random excerpt.
        Duplicate rows count once, texts without letters are skipped, and empty input yields a model with no languages.
        Increase ``n_hidden`` and ``n_steps`` when training on many languages.
        """
        languages, labels, excerpts = _sample_training_data(docs, max_rows, seed)
        rng = np.random.default_rng(seed)
        initial_parameters = init_parameters(n_hidden, len(languages), rng)
        if not languages:
            return cls(languages, initial_parameters)
        data, offsets = get_bytes_and_offsets(excerpts)
        sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)

        def compute_gradient(parameters: Parameters) -> Parameters:
            rows = rng.choice(len(labels), _TRAINING_LANES, p=sampling_probs)
            starts = rng.integers(offsets[rows], offsets[rows + 1])
            lengths = np.minimum(
                offsets[rows + 1] - starts,
                rng.integers(1, 8 * _TRAINING_WINDOW, len(rows)),
            )
            return loss_and_gradient(
                parameters,
                _padded_windows(data, starts, lengths, _TRAINING_WINDOW),
                labels[rows],
            )[1]

        return cls(
            languages, adam(initial_parameters, compute_gradient, n_steps, _RATE)
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and its ``score``, the mean probability over all bytes.

        Ties resolve to the first language in sorted order. The result is ``und`` with a score of 0 if the text is null
        or has no letters, or if the model has no languages. Only the text is read, so duplicates get the same result.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        def identify_block(texts: pa.Array) -> pa.Array:
            probs = self.pooled_probabilities(texts)
            predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted_langs, np.minimum(probs.max(axis=1), 1)], ["lang", "score"]
            )

        prediction = make_text_udf(
            identify_block, "struct<lang: string, score: double>"
        )(text)
        return F.when(_has_letter(text), prediction).otherwise(undetermined)

    def label_bytes(self, text: Column | str) -> Column:
        """Return each UTF-8 byte's most likely language as an index into ``languages``, or null if that is empty."""

        def label_block(texts: pa.Array) -> pa.Array:
            labels = [
                probs.argmax(axis=0).T[probs.any(axis=0).T]
                for _, probs in self._by_window(texts)
            ]
            return to_list_array(
                np.concatenate([[], *labels]).astype(np.int16),
                get_bytes_and_offsets(texts)[1],
            )

        return (
            make_text_udf(label_block, "array<smallint>")(text)
            if self.languages
            else F.lit(None)
        )

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) matrix of probabilities averaged over bytes. Empty texts get zeros."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probs in self._by_window(texts):
            np.add.at(sums, text_indices, probs.sum(axis=1).T)
        return sums / np.maximum(np.diff(get_bytes_and_offsets(texts)[1]), 1)[:, None]

    def _by_window(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and (language, time, batch) probabilities per batch of windows, with padding zeroed."""
        data, offsets = get_bytes_and_offsets(texts)
        n_windows = -(-np.diff(offsets) // _WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + concat_ranges(0, n_windows) * _WINDOW
        lengths = offsets[text_indices + 1] - starts
        for batch in (
            slice(start, start + _LANES)
            for start in range(0, len(text_indices), _LANES)
        ):
            symbols = _padded_windows(data, starts[batch], lengths[batch], _WINDOW)
            yield text_indices[batch], label_probabilities(self.parameters, symbols) * (
                symbols != PAD
            )


def _sample_training_data(
    docs: DataFrame, max_rows: int, seed: int
) -> tuple[tuple[str, ...], np.ndarray, pa.Array]:
    """Return the sorted languages, plus a label and an excerpt for each sampled document."""
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    counts = checkpoint_and_measure(count_by(labelled, ["lang"], "n_docs"))
    labelled = lookup_join(
        labelled, counts, ["lang"], spread_by=["doc_id"], key_counts=counts.rows
    )
    sample = lowest(
        labelled, uniform(seed, "doc_id", "lang") * F.col("n_docs"), max_rows
    ).filter(_has_letter("text"))
    table = sample.select("lang", random_passage(_EXCERPT_CHARS, seed)).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    encoded = table["lang"].combine_chunks().dictionary_encode()
    return (
        tuple(encoded.dictionary.to_pylist()),
        encoded.indices.to_numpy(),
        table["text"].combine_chunks(),
    )


def _padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return a (time, batch) matrix of byte windows beginning at ``starts`` and padded beyond ``lengths``."""
    time_steps = np.arange(width)[:, None]
    return np.where(
        time_steps < lengths, data.take(starts + time_steps, mode="clip"), np.int64(PAD)
    )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))
