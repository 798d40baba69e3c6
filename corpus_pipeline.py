"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the table directory. Every stage except the last
returns a subset of the input rows, unmodified. Null text is treated as empty and fails the quality filter,
duplicate rows collapse to one, extra columns pass through regardless of name, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibblefit.llm import production
from kibblefit.llm.corpus import (
    repartition_small_scan,
    read_corpus_table,
    filter_kept_documents,
    stored,
)
from kibblefit.llm.exact_copies import drop_exact_duplicates
from kibblefit.llm.jaccard import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``docs`` and the trusted documents in ``labels``."""
    model = production.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return repartition_small_scan(docs).filter(
        model.score("text") >= production.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (Jaccard threshold 0.8 over five-word shingles)."""
    return drop_near_duplicates(repartition_small_scan(docs), words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    return filter_kept_documents(
        docs, production.build_mixture(repartition_small_scan(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, each with its token ids and its position in a training sequence."""
    return production.pack_training_documents(
        repartition_small_scan(docs), with_ids=True
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
