"""Enrich the dog register with per-owner dog counts, write and validate it, and report percentages for two breeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import DOG_COUNT, OWNER, REPORTED_BREEDS
from kibblefit.functions.breeds import (
    BREED_COLUMNS,
    purebred_counts,
    purebred_percentages,
)
from kibblefit.functions.expressions import quoted
from kibblefit.operators.frames import rename_column
from kibblefit.operators.joins import add_group_counts, count_by, lookup_join
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure
from kibblefit.operators.summary import summarize_counts
from kibblefit.report import Report
from kibblefit.sources import storage
from kibblefit.sources.delimited import (
    LINE_COLUMNS,
    resolve_columns_and_records,
    select_cells,
    split_cells,
)
from kibblefit.sources.lines import read_lines
from kibblefit.sources.schemas import DOG_CSV_LAYOUT

_REQUIRED_COLUMNS = (OWNER, "geburtsjahr_hund", *BREED_COLUMNS)
_PREVIEW_ROWS = 20
_INVALID_MEAN_MESSAGE = (
    f"the mean of {DOG_COUNT} is below 1, though every owner has at least one dog"
)


def run(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write and return ``<output>/register``: the rows with an owner, as string columns, plus ``anzahl``."""
    with Report(spark, "register", output) as report:
        columns, records = resolve_columns_and_records(
            read_lines(spark, source), DOG_CSV_LAYOUT, _REQUIRED_COLUMNS
        )
        dogs = split_cells(records, columns)
        owner_counts = checkpoint_and_measure(
            count_by(select_cells(records, columns, [OWNER]), [OWNER], DOG_COUNT),
            total=F.sum(DOG_COUNT),
        )
        n_records = owner_counts.figures["total"] or 0
        report.preview("Input", dogs.drop(*LINE_COLUMNS), _PREVIEW_ROWS)
        report.figures("Input", n_records=n_records)
        report.lap("Read the input")

        enriched_df = enrich_dogs(dogs, "line_id", owner_counts).drop(*LINE_COLUMNS)
        enriched_df = storage.write_table(enriched_df, f"{report.folder}/register")
        report.preview("Result", enriched_df, _PREVIEW_ROWS)
        report.lap("Added the dog counts and stored the register")

        summary = summarize_counts(
            count_by(enriched_df, [DOG_COUNT], "n"), [], DOG_COUNT, "n"
        ).first()
        report.figures(f"Summary of {DOG_COUNT}", **summary.asDict())
        if summary.n_values and summary.mean < 1:
            raise RuntimeError(_INVALID_MEAN_MESSAGE)

        breed_metrics = (
            enriched_df.agg(*purebred_counts())
            .select(*purebred_percentages(F.lit(n_records)))
            .first()
        )
        report.figures(
            "Purebred dogs with an owner, against all records", **breed_metrics.asDict()
        )
        report.lap("Checked the stored register")
    return enriched_df


def read_owners_and_breeds(lines: DataFrame) -> DataFrame:
    """Parse the columns needed by :func:`compute_register_metrics` as strings, resolving them by header."""
    columns, records = resolve_columns_and_records(
        lines, DOG_CSV_LAYOUT, _REQUIRED_COLUMNS
    )
    return select_cells(records, columns, [OWNER, *BREED_COLUMNS])


def enrich_dogs(
    dogs: DataFrame, row_key: str, owner_counts: SizedFrame | None = None
) -> DataFrame:
    """Return dogs with an owner: owner column first, birth year renamed to ``gj`` and the owner's dog count last.

    ``owner_counts`` optionally supplies precomputed dog counts per owner.
    """
    owned_df = rename_column(dogs, "geburtsjahr_hund", "gj").filter(
        F.col(OWNER).isNotNull()
    )
    if owner_counts is None:
        enriched_df = add_group_counts(
            owned_df, {DOG_COUNT: [OWNER]}, spread_by=[row_key]
        )
    else:
        enriched_df = lookup_join(
            owned_df,
            owner_counts,
            [OWNER],
            spread_by=[row_key],
            key_counts=owner_counts.rows,
        )
    return enriched_df.select(
        OWNER, *(quoted(name) for name in enriched_df.columns if name != OWNER)
    )


def compute_register_metrics(dogs: DataFrame) -> DataFrame:
    """Compute the job's metrics as a single row from one per-owner aggregation, without building the enriched table.

    Purebred counts include only dogs with an owner, but percentages use all records as the denominator.
    The query fails if the mean dog count is below 1.
    """
    has_owner = F.col(OWNER).isNotNull()
    n = F.col("n")
    owner_counts = dogs.groupBy(OWNER).agg(F.count("*").alias("n"), *purebred_counts())
    count_exprs = {"n_records": n, "n_owned": F.when(has_owner, n)}
    count_exprs.update(
        {
            f"n_{breed}": F.when(has_owner, F.col(f"n_{breed}"))
            for breed in REPORTED_BREEDS
        }
    )
    totals = owner_counts.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in count_exprs.items()
        ),
        F.sum(F.when(has_owner, n.cast("double") * n)).alias("sum_of_counts"),
    )
    mean = F.try_divide("sum_of_counts", "n_owned")
    checked_mean = F.when(mean < 1, F.raise_error(_INVALID_MEAN_MESSAGE)).otherwise(
        mean
    )
    return totals.select(
        "n_records",
        "n_owned",
        checked_mean.alias(f"mean_{DOG_COUNT}"),
        *purebred_percentages(F.col("n_records")),
    )
