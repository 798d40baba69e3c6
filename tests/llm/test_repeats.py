import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kibblefit.llm import bwt, queries
from kibblefit.llm.anchors import split_anchored_segments
from kibblefit.llm.repeats import remove_repeats
from tests.llm.support import make_documents_df, random_text, read_texts
from tests.support.compare import assert_same_rows

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes),
    min_size=1,
    max_size=6,
)


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def expected_repeat_removal(texts, length):
    texts = [text.encode() for text in texts]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                repeat_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield spans.tolist(), np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()


def run_repeat_removal(spark, texts, **options):
    rows = sorted(remove_repeats(make_documents_df(spark, texts), **options).collect())
    return [([list(span) for span in row.removed], row.kept) for row in rows]


@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 30))
@settings(deadline=None, database=None)
def test_bwt_merge_order_and_lcp_match_naive_suffix_sort(shards, depth):
    transforms = [bwt.transform(pa.array(strings, pa.binary())) for strings in shards]
    suffixes = []
    for strings, transform in zip(shards, transforms):
        suffixes_by_position = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        suffixes += [
            suffixes_by_position[position][:depth] for position in transform.suffixes
        ]
    merged = bwt.merge([transform.bwt for transform in transforms], depth)
    sorted_suffixes = sorted(suffixes)
    assert [sorted_suffixes[rank] for rank in merged.places] == suffixes
    assert merged.lcp.tolist() == [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]


@given(STRINGS, st.integers(1, 8), st.integers(1, 100))
@settings(deadline=None, database=None)
def test_find_repeat_starts_accounts_for_duplicate_strings(
    strings, length, shard_bytes
):
    copy_counts = np.array([2] + [1] * (len(strings) - 1))
    counts = Counter(
        window
        for string in [strings[0], *strings]
        for window in sliding_windows(string, length)
    )
    expected = [
        counts[string[start : start + length]] > 1
        for string in strings
        for start in range(len(string))
    ]
    assert (
        bwt.find_repeat_starts(
            pa.array(strings, pa.binary()), copy_counts, length, shard_bytes
        ).tolist()
        == expected
    )


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    passage = random_text(random.Random(1), 7000)
    texts = [passage, "", "short", "z" * 2000, "offset " + passage, "abc" * 500]
    data = "".join(texts).encode()
    anchor_by_window = {}
    n_windows = 0
    for anchor, _, start, end, _ in zip(
        *split_anchored_segments(pa.array(texts), 50, 16)
    ):
        assert end - start < 400
        for window in sliding_windows(data[start:end], 50):
            assert anchor_by_window.setdefault(window, anchor) == anchor
            n_windows += 1
    assert n_windows == sum(len(sliding_windows(text.encode(), 50)) for text in texts)


def test_repeat_removal_matches_brute_force(spark, corpus):
    rows = read_texts(corpus)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            rows, expected_repeat_removal([text for _, text in rows], 200)
        )
    ]
    assert_same_rows(queries.repeats_removed(spark, corpus).collect(), expected)


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    texts = [
        "0123456789",
        "(0123456789)",
        "abcdefghi",
        "abcdefghi",
        "ABCDE",
        "FGHIJ",
        "ABCDEFGHIJ",
        "q" * 10,
        "r" * 11,
    ]
    removed_spans = [spans for spans, _ in run_repeat_removal(spark, texts, length=10)]
    assert removed_spans == [[[0, 10]], [[1, 11]], [], [], [], [], [], [], [[0, 11]]]


def test_splitting_skewed_anchors_preserves_result(spark, large_scale_plans):
    rng = random.Random(2)
    long_repeat = random_text(rng, 30)
    short_repeat = random_text(rng, 30)[:40]
    texts = [
        f"{random_text(rng, 20)}{repeat}{random_text(rng, 20)}"
        for repeat in [long_repeat, short_repeat] * 25
    ]
    texts += [long_repeat] * 20 + ["a" * 5000, "a" * 61, "xy" * 900]
    assert run_repeat_removal(spark, texts, length=60, max_group=4) == list(
        expected_repeat_removal(texts, 60)
    )


def test_rejects_length_below_anchor_minimum(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeats(make_documents_df(spark, ["text"]), length=7)
