import numpy as np
import pyarrow as pa
import pytest

from kibblefit.llm import queries
from kibblefit.llm.corpus import read_corpus_table
from kibblefit.llm.near_vectors import estimate_link_recall, find_near_vector_components
from tests.llm.support import brute_force_components
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def link_counts(spark, vectors, **options):
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    return np.array(
        [
            row.n_links
            for row in sorted(
                find_near_vector_components(embeddings_df, **options).collect()
            )
        ]
    )


def exact_link_counts(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1


def test_components_match_brute_force(spark, corpus):
    rows = read_rows(corpus, "embeddings")
    ids, vectors = [row["vec_id"] for row in rows], [
        np.array(row["embedding"] or [], float) for row in rows
    ]
    vectors = [
        l2_normalize(vector) if np.isfinite(vector).all() and vector.any() else ()
        for vector in vectors
    ]
    components = brute_force_components(
        ids,
        lambda i, j: 0 < len(vectors[i]) == len(vectors[j])
        and vectors[i] @ vectors[j] >= 0.95,
    )
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in zip(ids, components)
    ]
    assert_same_rows(queries.near_vector_groups(spark, corpus).collect(), expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(3000, 64)))
    above = random_vectors_at_cosine(rng, base[:1000], 0.95 + 1e-9)
    below = random_vectors_at_cosine(rng, base[-500:], 0.95 - 1e-9)
    vectors = np.vstack([base, above, below])
    actual = link_counts(spark, vectors)
    exact = exact_link_counts(vectors)
    assert (
        exact.sum() == 2000
        and (actual <= exact).all()
        and actual.sum() >= 0.98 * exact.sum()
    )


@pytest.mark.parametrize("closeness", [0.999, 0.975])
def test_skewed_group_is_split_without_double_counting_links(
    spark, large_scale_plans, closeness
):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(200, 32)))
    vectors = np.vstack(
        [base, random_vectors_at_cosine(rng, base[[0] * 100], closeness)]
    )
    actual = link_counts(spark, vectors, part_rows=24)
    exact = exact_link_counts(vectors)
    assert (actual <= exact).all() and actual.sum() >= 0.98 * exact.sum()


def test_handles_squared_norm_overflow_and_underflow(spark):
    vectors = np.array([[3.0, 4.0], [3e300, 4e300], [3e-300, 4e-300], [-3.0, -4.0]])
    assert link_counts(spark, vectors).tolist() == [2, 2, 2, 0]


def test_recall_is_measured_against_brute_force(spark, awkward_corpus):
    embeddings_df = read_corpus_table(spark, awkward_corpus, "embeddings")
    result_df = find_near_vector_components(embeddings_df)
    assert estimate_link_recall(embeddings_df, result_df, every=2, block_rows=20) == 1
    assert (
        estimate_link_recall(
            embeddings_df,
            result_df.withColumn("n_links", result_df.n_links / 4),
            every=2,
        )
        == 0.25
    )
