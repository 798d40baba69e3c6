import itertools
import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kibblefit.llm import jaccard, queries
from kibblefit.llm.jaccard import (
    bitmap_of,
    drop_near_duplicates,
    find_jaccard_components,
)
from tests.llm.support import (
    brute_force_components,
    apply_random_edits,
    make_documents_df,
    random_text,
    read_texts,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_query_plan


def expected_components(rows, shingle_size, threshold):
    doc_words = [text.encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ) >= Fraction(str(threshold))

    components = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    return [
        (row[0], len(shingles), component_id, n_links)
        for row, shingles, (n_links, component_id) in zip(
            rows, shingle_sets, components
        )
    ]


@pytest.fixture(scope="module")
def around_the_threshold():
    """A large cluster of texts with varying similarity, chains of edits and truncations, and shared boilerplate."""
    rng = random.Random(4)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(70)
    ] + chain
    texts += [" ".join(original.split(" ")[:n_words]) for n_words in range(1, 150, 4)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def blocked_sets(monkeypatch):
    """Capture each similarity join's DataFrame of shingle sets and their blocks before it is materialized."""
    captured_dfs, original_stored = [], jaccard.stored

    def capture_and_store(df, purpose):
        captured_dfs.append(df)
        return original_stored(df, purpose)

    monkeypatch.setattr(jaccard, "stored", capture_and_store)
    return captured_dfs


def test_components_match_brute_force(spark, corpus):
    actual = queries.near_copy_groups(spark, corpus).collect()
    assert_same_rows(actual, expected_components(read_texts(corpus), 4, 0.85))


@pytest.mark.parametrize(
    "words, threshold, part_rows", [(5, 0.8, 512), (2, 0.5, 16), (3, 1.0, 16)]
)
def test_counts_each_link_exactly_once(
    spark, around_the_threshold, words, threshold, part_rows
):
    result_df = find_jaccard_components(
        make_documents_df(spark, around_the_threshold),
        words,
        threshold,
        part_rows=part_rows,
    )
    expected = expected_components(
        list(enumerate(around_the_threshold)), words, threshold
    )
    assert_same_rows(result_df.drop("kept", "text_key").collect(), expected)


def test_deduplication_keeps_min_id_per_component_without_broadcasts(
    spark, around_the_threshold, large_scale_plans
):
    expected_ids = {
        row[2]
        for row in expected_components(list(enumerate(around_the_threshold)), 5, 0.8)
    }
    actual = drop_near_duplicates(
        make_documents_df(spark, around_the_threshold)
    ).collect()
    assert_same_rows(
        actual, [(doc_id, around_the_threshold[doc_id]) for doc_id in expected_ids]
    )


def test_dense_group_pruning_preserves_components(spark, around_the_threshold):
    result_df = find_jaccard_components(
        make_documents_df(spark, around_the_threshold), count_links=False, part_rows=3
    )
    expected = expected_components(list(enumerate(around_the_threshold)), 5, 0.8)
    assert_same_rows(
        result_df.drop("kept", "text_key").collect(), [row[:3] for row in expected]
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (20, 17, 19, 16))
    ]
    texts += ["É X", "é x", "É\x0b\x0cx", "É\xa0x"]
    actual = sorted(
        find_jaccard_components(
            make_documents_df(spark, texts), words=1, threshold=0.85
        ).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5, 4, 7]


def test_blocking_excludes_texts_with_incidental_overlap(spark, blocked_sets):
    # Synthetic pairs of texts that share one word. It is their longest word, so it ranks as their rarest.
    texts = [
        " ".join(
            [
                f"a-long-common-word-{doc_id // 2}",
                *(f"w{doc_id}.{n}" for n in range(40)),
            ]
        )
        for doc_id in range(60)
    ]
    texts += [" ".join(f"copy{n}" for n in range(size)) for size in (40, 39)]
    actual = (
        find_jaccard_components(make_documents_df(spark, texts), words=1)
        .drop("kept", "text_key")
        .collect()
    )
    assert_same_rows(actual, expected_components(list(enumerate(texts)), 1, 0.8))
    assert sorted(row.doc_id for row in blocked_sets[0].collect()) == [60, 61]


def test_rare_shingles_are_exploded_once_without_broadcasts(
    spark, blocked_sets, large_scale_plans
):
    find_jaccard_components(
        make_documents_df(spark, ["a b c d e f", "a b c d e g"]), words=1
    )
    assert len(re.findall(r"explode\(rare", get_query_plan(blocked_sets[0]))) == 1


def test_links_pairs_at_threshold_when_shared_shingles_span_blocks(spark):
    # Synthetic pairs whose unique words rank as rarest. Each shared word ranks first in a separate single-word text.
    single_word_texts, paired_texts = [], []
    for pair_id, (n_shared, *n_unique) in enumerate(
        [(4, 1, 0), (8, 1, 1), (96, 24, 0), (100, 25, 0), (200, 20, 30)]
    ):
        shared_words = [f"c{pair_id}.{n}" for n in range(n_shared)]
        single_word_texts += shared_words
        paired_texts += [
            " ".join(
                shared_words
                + [f"own-{pair_id}.{side}.{n}" for n in range(n_unique[side])]
            )
            for side in (0, 1)
        ]
    actual = sorted(
        find_jaccard_components(
            make_documents_df(spark, single_word_texts + paired_texts),
            words=1,
            threshold=0.8,
        ).collect()
    )
    assert [row.n_links for row in actual] == [0] * len(single_word_texts) + [1] * len(
        paired_texts
    )


def test_handles_null_empty_short_and_duplicate_rows(spark):
    texts = [None, "", " ", "a", "a b", "a b c", "a b c d", "a b c d e", "b c d e"]
    rows = [*enumerate(texts), (7, texts[7]), (7, "x y z"), (None, "x y"), (None, None)]
    result_df = find_jaccard_components(
        spark.createDataFrame(rows, "doc_id long, text string"), words=1, threshold=0.5
    )
    expected = expected_components(
        [(doc_id, text or "") for doc_id, text in rows], 1, 0.5
    )
    assert_same_rows(result_df.drop("kept", "text_key").collect(), expected)


@pytest.mark.parametrize("threshold", ["0.1", "0.5", "0.8", "0.85", "1"])
def test_prefix_overlap_of_similar_sets_exceeds_combined_slack(threshold):
    similarity = Fraction(threshold)
    for sizes in itertools.combinations_with_replacement(
        [*range(1, 260), 999, 1000, 1250, 2001], 2
    ):
        overlap = math.ceil(sum(sizes) * similarity / (1 + similarity))
        if overlap <= min(sizes):
            prefix_lengths, slacks = zip(
                *(jaccard.prefix_sizes(size, similarity) for size in sizes)
            )
            suffix_lengths = [size - n for size, n in zip(sizes, prefix_lengths)]
            assert min(suffix_lengths) >= 0 and overlap - max(suffix_lengths) > sum(
                slacks
            )


@given(*[st.sets(st.integers(0, 2000), min_size=1, max_size=300)] * 2)
@settings(deadline=None, database=None)
def test_bitmap_hamming_distance_is_at_most_symmetric_difference_size(left, right):
    bitmaps = [
        bitmap_of(np.array(sorted(shingles))).view(np.uint64)
        for shingles in (left, right)
    ]
    folded = [
        np.bitwise_xor.reduce(bitmap.reshape(-1, min(map(len, bitmaps))))
        for bitmap in bitmaps
    ]
    assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(left ^ right)
