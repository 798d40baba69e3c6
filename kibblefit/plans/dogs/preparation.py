"""Preparing the register for the age network: splitting, sampling, encoding and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import (
    AGE_CLASS,
    AGE_INPUTS,
    AGE_TEST_FRACTION,
    DEFAULT_SEED,
    OWNER,
)
from kibblefit.models.classifier import WEIGHT, count_distinct_combinations
from kibblefit.operators.encoding import Vocabularies, code_column, encode_key
from kibblefit.operators.splits import sample_one_row, split_exactly
from kibblefit.plans.dogs.inputs import (
    read_dogs,
    read_labelled_dogs,
    read_unique_arrivals,
)
from kibblefit.sources import storage

_CATEGORICAL_COLUMNS = (*AGE_INPUTS, AGE_CLASS)


def dog_exact_split(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign labelled dogs to a reproducible random split with exactly 25% (rounded up) in the test set."""
    return split_exactly(
        read_labelled_dogs(spark, tables).select("entry_id", AGE_CLASS),
        "entry_id",
        AGE_TEST_FRACTION,
        seed,
    )


def random_labelled_dog(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one labelled dog for a spot check. The result is deterministic for a given seed."""
    return sample_one_row(
        read_labelled_dogs(spark, tables).select("entry_id", *_CATEGORICAL_COLUMNS),
        "entry_id",
        seed,
    )


def dog_category_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the feature and label vocabularies, with the number of labelled dogs per value.

    Codes start at 0 and follow code point order, with null last if present. Values that occur only in unlabelled
    rows are excluded.
    """
    vocab = Vocabularies.fit(read_labelled_dogs(spark, tables), _CATEGORICAL_COLUMNS)
    return vocab.save(storage.new_scratch_path(spark, "code-lists")).withColumnRenamed(
        "n_rows", "n_dogs"
    )


def dog_category_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Ordinal-encode the three features and the label of each labelled dog.

    Each column is encoded independently, from 0 in code point order with null last, so codes are never null.
    """
    dogs_df = read_labelled_dogs(spark, tables).select(
        "entry_id", *_CATEGORICAL_COLUMNS
    )
    return (
        Vocabularies.fit(dogs_df, _CATEGORICAL_COLUMNS)
        .encode(dogs_df, _CATEGORICAL_COLUMNS, spread_by=["entry_id"])
        .drop(*_CATEGORICAL_COLUMNS)
    )


def dog_codes_decoded(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct code combination among labelled dogs with its dog count and decoded values."""
    combinations_df = count_distinct_combinations(
        read_labelled_dogs(spark, tables), _CATEGORICAL_COLUMNS
    ).rows
    vocab = Vocabularies.fit(combinations_df, _CATEGORICAL_COLUMNS, WEIGHT)
    code_columns = [code_column(name) for name in _CATEGORICAL_COLUMNS]
    encoded_df = vocab.encode(
        combinations_df, _CATEGORICAL_COLUMNS, spread_by=_CATEGORICAL_COLUMNS
    ).select(*code_columns, F.col(WEIGHT).alias("n_dogs"))
    return vocab.decode(encoded_df, _CATEGORICAL_COLUMNS, spread_by=code_columns)


def owner_dense_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each dog's owner as a dense index ordered by owner ID, with null owners last."""
    return encode_key(
        read_dogs(spark, tables).select("entry_id", OWNER),
        OWNER,
        "owner_code",
        spread_by=["entry_id"],
    )


def encode_new_dogs(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each new registration's features with the register's vocabularies and count its unseen values.

    Unseen values get a null code. New registrations never change the vocabularies, so trained models remain valid.
    """
    vocab = Vocabularies.fit(read_labelled_dogs(spark, tables), AGE_INPUTS)
    encoded_df = vocab.encode(
        read_unique_arrivals(spark, tables, AGE_INPUTS),
        AGE_INPUTS,
        spread_by=["arrival_id"],
    )
    n_unseen = sum(F.col(code_column(name)).isNull().cast("int") for name in AGE_INPUTS)
    return encoded_df.drop(*AGE_INPUTS).withColumn("n_unseen", n_unseen)
