import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kibblefit.llm import queries
from kibblefit.llm.packing import assemble_sequences, pack_documents, plan_packs
from tests.llm.support import make_documents_df, read_texts
from tests.support.compare import assert_same_rows


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
@settings(deadline=None, database=None)
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if packs and min(packs) + length <= 32:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    tokens_by_sequence = defaultdict(int)
    assigned_counts = Counter()
    for step in plan_packs(histogram, 32):
        assert step.first_rank == assigned_counts[step.length]
        assigned_counts[step.length] += step.n_sequences * step.per_sequence
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.n_sequences
        ):
            assert tokens_by_sequence[sequence_id] == step.first_offset
            tokens_by_sequence[sequence_id] += step.length * step.per_sequence
    assert assigned_counts == histogram and sorted(
        tokens_by_sequence.values()
    ) == sorted(packs)


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_packs(
                {length: 10**13 // (length + 50) ** 2 for length in range(1, 4097)},
                4096,
            )
        )
        < 500_000
    )


def test_packs_each_token_once_with_minimal_padding(spark, corpus, word_tokenizer):
    pieces = queries.packed_pieces(spark, corpus).collect()
    tokenizer = Tokenizer.from_str(word_tokenizer)
    max_length = max((piece.length for piece in pieces), default=1)
    expected = []
    for doc_id, text in read_texts(corpus):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), max_length):
            piece = token_ids[start : start + max_length]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths, default=0) <= 4096 and len(lengths) <= 1.01 * -(
        -sum(lengths) // 4096
    )


def test_documents_just_over_half_capacity_are_split_to_fill_sequences(
    spark, word_tokenizer, large_scale_plans
):
    pieces = pack_documents(
        make_documents_df(spark, ["dog " * 32] * 64),
        word_tokenizer,
        capacity=64,
        end_id=2,
    ).collect()
    assert sequence_lengths(pieces) == [64] * 33


def test_sequences_concatenate_pieces_and_pad_unless_length_is_power_of_two(
    spark, word_tokenizer
):
    texts = ["one two three four five", "a b c", "six"]
    long_ids, medium_ids, short_ids = (
        [*Tokenizer.from_str(word_tokenizer).encode(text).ids, 2] for text in texts
    )
    packed_df = pack_documents(
        make_documents_df(spark, [*texts, "a b c", "a b c"]),
        word_tokenizer,
        capacity=7,
        end_id=2,
    )
    sequences = assemble_sequences(packed_df, capacity=7).collect()
    actual = [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ]
    assert_same_rows(
        actual,
        [
            ([0], [*long_ids, 0]),
            ([0, 4], [*medium_ids, *short_ids, 0]),
            ([0], medium_ids),
            ([0], medium_ids),
        ],
    )
