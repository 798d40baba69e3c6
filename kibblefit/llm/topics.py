"""Assign topics to unlabelled documents by clustering hashed bag-of-words vectors across the corpus.

Vectors are standardised per language. Otherwise the clusters would simply reproduce the languages, and the topic
and language targets would conflict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import (
    Batches,
    Columns,
    EncodedWords,
    get_bytes_and_offsets,
    map_batches,
    offsets_to_parent_indices,
)

_N_BUCKETS = 128
_N_LANGUAGE_GROUPS = 251
_KMEANS_ROUNDS = 2
_STEPS_PER_DEVIATION = 16


def vocabulary_sketches(words: EncodedWords) -> pa.Array:
    """Return a sketch per text: the square root of each word hash bucket's relative frequency, scaled to a byte."""
    n_words = np.diff(words.offsets)
    flat_idx = (
        offsets_to_parent_indices(words.offsets) * _N_BUCKETS
        + (words.hashes() % _N_BUCKETS).astype(np.int64)[words.codes]
    )
    counts = np.bincount(flat_idx, minlength=len(n_words) * _N_BUCKETS).reshape(
        -1, _N_BUCKETS
    )
    sketches = np.rint(255 * np.sqrt(counts / np.maximum(n_words, 1)[:, None])).astype(
        np.uint8
    )
    return pa.array(map(np.ndarray.tobytes, sketches), pa.binary())


def assign_topics(profiles_df: DataFrame, n_topics: int, seed: int = 0) -> Column:
    """Run a few spherical k-means iterations on ``profiles_df`` (lang, sketch) and return a 0-based topic column."""
    inputs = [F.pmod(F.xxhash64("lang"), _N_LANGUAGE_GROUPS), F.col("sketch")]

    def moment_terms(
        language: np.ndarray, sketch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return language, np.hstack([np.ones_like(sketch), sketch, sketch**2])

    n, total, sum_squares = np.hsplit(
        _sum_vectors_by_group(
            profiles_df.select(inputs),
            moment_terms,
            (_N_LANGUAGE_GROUPS, 3 * _N_BUCKETS),
        ),
        3,
    )
    mean = total / np.maximum(n, 1)
    stddev = np.sqrt(np.maximum(sum_squares / np.maximum(n, 1) - mean**2, 1))

    def make_assigner(centroids: np.ndarray) -> Callable:
        unit_centroids = centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1
        )

        def assign(
            language: np.ndarray, sketch: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            z_scores = (sketch - mean[language]) / stddev[language]
            # Centre each row, since short texts score low across buckets regardless of topic.
            z_scores = np.rint(
                _STEPS_PER_DEVIATION * (z_scores - z_scores.mean(axis=1, keepdims=True))
            )
            return np.round(z_scores @ unit_centroids.T, 6).argmax(axis=1), z_scores

        return assign

    assign = make_assigner(
        np.random.default_rng(seed).normal(size=(n_topics, _N_BUCKETS))
    )
    for _ in range(_KMEANS_ROUNDS):
        assign = make_assigner(
            _sum_vectors_by_group(
                profiles_df.select(inputs), assign, (n_topics, _N_BUCKETS)
            )
        )

    @F.arrow_udf("long")
    def topic(language: pa.Array, sketch: pa.Array) -> pa.Array:
        return pa.array(assign(language.to_numpy(), _sketches_to_matrix(sketch))[0])

    return topic(*inputs)


def _sum_vectors_by_group(
    df: DataFrame, map_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the vectors from ``map_fn`` by group. They are integer-valued, so the sums do not depend on row order."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for language, sketch in (batch.columns for batch in batches):
            groups, vectors = map_fn(language.to_numpy(), _sketches_to_matrix(sketch))
            for group in np.unique(groups):
                sums[group] += vectors[groups == group].sum(axis=0)
        yield np.flatnonzero(sums), sums[sums != 0].astype(np.int64)

    sums = np.zeros(shape)
    for flat_idx, total in (
        map_batches(df, sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        sums.flat[flat_idx] = total
    return sums


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(sketches)[0].reshape(-1, _N_BUCKETS).astype(float)
