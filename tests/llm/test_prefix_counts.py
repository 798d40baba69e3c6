import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Prepend

from kibblefit.llm import queries
from kibblefit.llm.prefix_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from kibblefit.llm.tokenizing import WordCache, id_table, pretokenize
from tests.llm.support import make_documents_df, read_texts
from tests.support.compare import assert_same_rows

FRAGMENTS = [*"ae sT1'.,!<|\n\r\t\x0b\x1c\x85\xa0éΣİ語\N{DOG}", "'re", "'ll", "'s"]
FRAGMENTS += map(
    chr, [0x301, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x202F, 0x205F, 0x3000]
)
FRAGMENTS += ["  ", "\n\n", " the", "ing", "....", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_str(byte_tokenizer)


@pytest.fixture(scope="module")
def step_table(byte_tokenizer):
    return WordCache(PrefixCounter(byte_tokenizer).steps, max_bytes=5000)


@pytest.fixture(scope="module")
def id_tables(byte_tokenizer, word_tokenizer):
    return [
        (id_table(definition), Tokenizer.from_str(definition))
        for definition in (byte_tokenizer, word_tokenizer)
    ]


@given(TEXTS | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1500)
def test_prefix_counts_match_encoded_prefix_lengths(library, step_table, text):
    deltas, _ = step_table.spell(pretokenize(pa.array([text])))
    assert deltas.cumsum().tolist() == [
        len(encode_token_ids(library, text[: end + 1])) for end in range(len(text))
    ]


@given(st.lists(TEXTS, min_size=1, max_size=3))
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(id_tables, texts):
    for table, tokenizer in id_tables:
        ids, offsets = table.spell(pretokenize(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            encode_token_ids(tokenizer, text) for text in texts
        ]


def test_token_counts_match_reference_tokenizer(spark, corpus, library):
    counts = [
        (doc_id, len(text.encode()), len(encode_token_ids(library, text)))
        for doc_id, text in read_texts(corpus)
    ]
    actual = queries.token_counts(spark, corpus).drop("chars_within_limit").collect()
    assert_same_rows(actual, [(*row, row[-1] > 512) for row in counts])


def test_stored_counts_support_truncation_and_token_budget_lookups(
    spark, byte_tokenizer, library, tmp_path
):
    texts = ["Internationalisation, naïvely, isn't  hard.", "", None]
    prefix_token_counts(make_documents_df(spark, texts), byte_tokenizer).write.parquet(
        f"{tmp_path}/counts"
    )
    input_df = spark.read.parquet(f"{tmp_path}/counts").withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(50)))
    )
    counts, n = F.col("prefix_tokens"), F.col("n")
    result_df = input_df.select(
        "doc_id", n, tokens_in_prefix(counts, n), longest_prefix_within(counts, n)
    )
    for doc_id, n, *actual in result_df.collect():
        text = texts[doc_id] or ""
        max_prefix_length = max(
            end
            for end in range(len(text) + 1)
            if len(encode_token_ids(library, text[:end])) <= n
        )
        assert actual == [len(encode_token_ids(library, text[:n])), max_prefix_length]


def test_rejects_unsupported_tokenizers(spark, byte_tokenizer, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level BPE"):
        prefix_token_counts(make_documents_df(spark, ["text"]), word_tokenizer)
    prepend_tokenizer = Tokenizer.from_str(byte_tokenizer)
    prepend_tokenizer.normalizer = Prepend("_")
    with pytest.raises(ValueError, match="word by word"):
        id_table(prepend_tokenizer.to_str())
