"""Production settings for building the training corpus, shared by the standalone queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.corpus import held_out
from kibblefit.llm.mixing import build_document_profiles, sample_to_targets
from kibblefit.llm.packing import pack_documents
from kibblefit.llm.quality import QualityModel
from kibblefit.llm.tokenizing import read_tokenizer

MIN_QUALITY = 0.3

# Each category's share is proportional to the square root of its token count, which downweights dominant categories.
MIXTURE_TARGETS = {"topic": 0.5, "lang": 0.5, "source": 0.5}
MIXTURE_TOKEN_SHARE = 0.5

TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the documents that are not held out, using those labelled good as positives and all as unlabelled."""
    return QualityModel.fit(
        docs.filter(~held_out()), trusted=labels.filter(F.col("quality") == 1)
    )


def build_mixture(docs: DataFrame) -> DataFrame:
    """Return each document's profile, its sampling probability and whether it was sampled."""
    profiles = build_document_profiles(docs, read_tokenizer(TRAINING_TOKENIZER))
    return sample_to_targets(profiles, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)


def pack_training_documents(docs: DataFrame, *, with_ids: bool) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece with the CRC-32 of its token ids and, optionally, the ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    settings = {
        "capacity": SEQUENCE_TOKENS,
        "end_id": END_OF_DOCUMENT_ID,
        "payload": None if with_ids else checksum,
    }
    pieces = pack_documents(docs, read_tokenizer(TRAINING_TOKENIZER), **settings)
    return pieces.select("*", checksum) if with_ids else pieces
