"""Deterministic random splits and sampling.

Rows are assigned by a seeded hash of their unique ``key``. Unlike ``randomSplit`` or ``rand``, the hash does
not depend on partitioning, row order or task retries, and labelling the rows needs no shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.domain import DEFAULT_SEED
from kibblefit.session import get_sort_range_rows

SPLIT_COL = "side"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLIT_NAMES = (TRAIN, VALIDATION, TEST)

_HASH_BITS = 63
_BITS_PER_PASS = 12


def split_at_random(
    rows: DataFrame,
    key: str,
    test_share: float,
    seed: int = DEFAULT_SEED,
    validation_share: float = 0.0,
) -> DataFrame:
    """Add ``side``: each row is independently ``test`` or ``validation`` with the given probability, else ``train``."""
    for fraction in (test_share, validation_share, test_share + validation_share):
        _validate_fraction(fraction)
    key_hash = _seeded_hash(key, seed, "split")
    test_cutoff = int(test_share * 2**_HASH_BITS) - 1
    validation_cutoff = int((test_share + validation_share) * 2**_HASH_BITS) - 1
    split = (
        F.when(key_hash <= test_cutoff, TEST)
        .when(key_hash <= validation_cutoff, VALIDATION)
        .otherwise(TRAIN)
    )
    return rows.withColumn(SPLIT_COL, split)


def split_exactly(
    rows: DataFrame, key: str, test_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side``, assigning exactly ``test_share`` of the rows (rounded up) to ``test`` uniformly at random.

    The test rows are those with the lowest hashes. To find the cutoff, a histogram of the leading hash
    bits narrows the search 4096-fold per pass until few rows remain, and only those are sorted.
    """
    _validate_fraction(test_share)
    key_hash = _seeded_hash(key, seed, "exact split")
    candidates_df = rows.select(key_hash.alias("luck"), F.col(key).alias("key"))
    target_rank = None
    for shift in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        hash_prefix = F.shiftright("luck", shift)
        histogram = sorted(candidates_df.groupBy(hash_prefix).count().collect())
        if target_rank is None:
            target_rank = math.ceil(
                sum(size for _, size in histogram) * Fraction(str(test_share))
            )
            if target_rank == 0:
                return _with_split_column(rows, F.lit(False))
        bucket, size, target_rank = _find_rank_bucket(histogram, target_rank)
        candidates_df = candidates_df.filter(hash_prefix == bucket)
        if size <= get_sort_range_rows(rows.sparkSession):
            break
    cutoff = candidates_df.orderBy("luck", "key").offset(target_rank - 1).first()
    return _with_split_column(
        rows,
        (key_hash < cutoff.luck)
        | ((key_hash == cutoff.luck) & (F.col(key) <= cutoff.key)),
    )


def assign_folds(
    rows: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, a random integer from 1 to ``n_folds``."""
    return rows.withColumn(
        "fold",
        (F.pmod(_seeded_hash(key, seed, "fold"), F.lit(n_folds)) + 1).cast("int"),
    )


def sample_one_row(rows: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one row (none if the input is empty) and add the input row count as ``n_candidates``.

    Sampling reads only the key column; the full row is then fetched with a filter pushed down to the scan.
    """
    sampled_key, n_candidates = rows.agg(
        F.min_by(key, _seeded_hash(key, seed, "draw")), F.count("*")
    ).first()
    return rows.filter(F.col(key) == F.lit(sampled_key)).withColumn(
        "n_candidates", F.lit(n_candidates).cast("bigint")
    )


def _seeded_hash(key: str, seed: int, salt: str) -> Column:
    """Hash ``key`` to a uniform integer in [0, 2 ** 63). Different salts give independent hashes for the same seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt} {seed}"), key), 1)


def _find_rank_bucket(
    histogram: list[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the bucket containing the ``rank``-th row, its size, and the row's rank within it."""
    for bucket, size in histogram:
        if rank <= size:
            return bucket, size, rank
        rank -= size
    raise RuntimeError("the rows changed while they were being split")


def _with_split_column(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn(SPLIT_COL, F.when(is_test, TEST).otherwise(TRAIN))


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a share of the rows must lie between 0 and 1, not {fraction}"
        )
