"""Queries that run each corpus operator with its production settings on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.llm import production
from kibblefit.llm.corpus import held_out, read_corpus_table, read_documents
from kibblefit.llm.exact_copies import find_exact_duplicates
from kibblefit.llm.jaccard import find_jaccard_components
from kibblefit.llm.language import LanguageModel
from kibblefit.llm.near_vectors import find_near_vector_components
from kibblefit.llm.pii import PATTERN_KINDS, fit_tagger, detect_pii
from kibblefit.llm.prefix_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from kibblefit.llm.repeats import remove_repeats
from kibblefit.llm.tokenizing import read_tokenizer

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's regex match counts, a digest of those matches, and all PII spans as ``kind:start:end``."""
    docs = read_documents(spark, tables)
    detections = docs.select(
        "doc_id", detect_pii("text", fit_tagger(docs)).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the held-out 20%."""
    docs = read_documents(spark, tables)
    model = production.train_quality_model(
        docs, read_corpus_table(spark, tables, "labels")
    )
    scored = docs.select("doc_id", held_out(), model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= production.MIN_QUALITY).cast("int")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language and its probability, from a model trained without the held-out 20%."""
    docs = read_documents(spark, tables)
    predictions = docs.select(
        "doc_id",
        LanguageModel.fit(docs.filter(~held_out())).identify("text").alias("best"),
    )
    return predictions.select(
        "doc_id", held_out(), F.col("best.lang").alias("lang_pred"), "best.score"
    )


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in the group is retained."""
    return find_exact_duplicates(read_corpus_table(spark, tables, "documents")).drop(
        "text_key"
    )


def repeats_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return each document's removal counts and a digest of the rest."""
    return remove_repeats(read_documents(spark, tables), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate component and degree at 0.85 Jaccard similarity over four-word shingles."""
    return find_jaccard_components(
        read_documents(spark, tables), words=4, threshold=0.85
    ).drop("kept", "text_key")


def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's component and degree at 0.95 cosine similarity, and whether it is retained."""
    return find_near_vector_components(
        read_corpus_table(spark, tables, "embeddings"), threshold=0.95
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's source, language, topic, token count, calibrated probability and whether it was sampled."""
    return production.build_mixture(read_documents(spark, tables)).drop("text_key")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return every document piece with its position in a training sequence and a checksum of its token ids."""
    return production.pack_training_documents(
        read_documents(spark, tables), with_ids=False
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the limit, and how many characters fit within the limit."""
    docs_with_counts = prefix_token_counts(
        read_documents(spark, tables), read_tokenizer(COUNTING_TOKENIZER)
    )
    counts = F.col("prefix_tokens")
    return docs_with_counts.select(
        "doc_id",
        "n_bytes",
        total_tokens(counts).alias("n_tokens"),
        (total_tokens(counts) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(counts, TOKEN_LIMIT).alias("chars_within_limit"),
    )
