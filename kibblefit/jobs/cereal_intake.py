"""Shared ingestion steps for the cereal jobs: read, infer types, quarantine incomplete rows and split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import RATING, RATING_TEST_FRACTION, UNKNOWN_MARKER
from kibblefit.functions.expressions import non_finite_reason, literal_array
from kibblefit.models.moments import Moments, compute_moments_by_part
from kibblefit.operators.frames import filter_complete_rows
from kibblefit.operators.splits import SPLIT_COL, SPLIT_NAMES, split_at_random
from kibblefit.report import Report
from kibblefit.sources.delimited import (
    LINE_COLUMNS,
    TypeInference,
    cast_cells,
    read_by_header,
)
from kibblefit.sources.lines import read_lines
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT
from kibblefit.sources.triage import REASON_COL, write_triage

_PREVIEW_ROWS = 5


class DataSplit(NamedTuple):
    rows: DataFrame
    moments: Moments


def ingest_cereals(
    spark: SparkSession,
    source: str,
    features: Sequence[str],
    report: Report,
    skip_unknown: bool = False,
) -> DataFrame:
    """Ingest the source into ``<report folder>/lines`` and return the rows with a finite rating and ``features``.

    Other rows go to that table's quarantine; with ``skip_unknown``, so do rows with the -1 sentinel in a
    feature. The CSV is parsed once: types are inferred during the write, and later passes read the stored
    columns. A non-numeric value makes its column infer as string, but only that row is rejected.
    """
    numeric_cols = (*features, RATING)
    raw_df = read_by_header(
        read_lines(spark, source), CEREAL_CSV_LAYOUT, ["cereal_name", *numeric_cols]
    )
    inference = TypeInference(raw_df, CEREAL_CSV_LAYOUT)
    df = cast_cells(inference.observed_cells(), dict.fromkeys(numeric_cols, "double"))
    if skip_unknown:
        df = df.replace(UNKNOWN_MARKER, None, list(features))
    checked_df = df.select(
        *LINE_COLUMNS,
        "cereal_name",
        *numeric_cols,
        non_finite_reason(numeric_cols).alias(REASON_COL),
    )
    triage = write_triage(checked_df, f"{report.folder}/lines")

    types, n_records = inference.found()
    report.preview(
        "Input", cast_cells(raw_df, types).drop(*LINE_COLUMNS), _PREVIEW_ROWS
    )
    report.figures(
        "Input", n_records=n_records, n_quarantined=triage.quarantined.count()
    )
    report.lap("Read the input")
    return triage.accepted.withColumns(
        {
            name: F.col(name).cast(_resolve_numeric_type(types[name]))
            for name in features
        }
    )


def read_valid_rows(
    spark: SparkSession, source: str, features: Sequence[str]
) -> tuple[DataFrame, TypeInference]:
    """Read the same rows as :func:`ingest_cereals` without materializing them, for single-pass callers.

    Column types are inferred during that pass; values are cast to double, the widest inferred numeric type.
    """
    numeric_cols = (*features, RATING)
    inference = TypeInference(
        read_by_header(read_lines(spark, source), CEREAL_CSV_LAYOUT, numeric_cols),
        CEREAL_CSV_LAYOUT,
    )
    return (
        filter_complete_rows(
            cast_cells(
                inference.observed_cells(), dict.fromkeys(numeric_cols, "double")
            ),
            numeric_cols,
        ),
        inference,
    )


def assign_splits(
    cereals: DataFrame, seed: int, validation_share: float = 0.0
) -> DataFrame:
    """Add the split column ``side``. Validation rows come from the training split, leaving the test split unchanged."""
    return split_at_random(
        cereals, "line_id", RATING_TEST_FRACTION, seed, validation_share
    )


def summarize_splits(
    cereals: DataFrame, features: Sequence[str]
) -> dict[str, DataSplit]:
    """Return each split's rows and moments, computing all moments in a single pass."""
    split_index = (
        F.array_position(literal_array(SPLIT_NAMES, "string"), F.col(SPLIT_COL)) - 1
    )
    moments = compute_moments_by_part(
        cereals, [*features, RATING], split_index, len(SPLIT_NAMES)
    )
    return {
        name: DataSplit(cereals.filter(F.col(SPLIT_COL) == name), stats)
        for name, stats in zip(SPLIT_NAMES, moments, strict=True)
    }


def _resolve_numeric_type(inferred_type: str) -> str:
    return "int" if inferred_type == "int" else "double"
