"""End-to-end batch jobs over the raw CSV line tables. Outputs and reports are written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibblefit.domain import (
    DEFAULT_SEED,
    NUTRITION_FEATURES,
    RATING_TEST_FRACTION,
    WHAT_IF_FOOD,
)
from kibblefit.jobs import (
    cereal_intake,
    owner_age,
    rating_regression,
    register,
    regression_tuning,
    regressor_comparison,
)
from kibblefit.operators.frames import create_local_df
from kibblefit.report import Report
from kibblefit.sources.lines import read_lines
from kibblefit.sources.tables import table_path


def dog_register_job(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, write and report on the register records that have an owner, adding the owner's dog count.

    Fields remain strings, so owner IDs that differ in spaces or leading zeros are distinct. The birth year is renamed
    to ``gj`` and the count column is ``anzahl``. Duplicate records are kept and counted.
    """
    return register.run(spark, table_path(tables, "dog_csv_lines"))


def dog_register_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the register job's metrics as one row: record counts, mean dogs per owner and two purebred percentages.

    The mean is computed over dogs, and the query fails if it is below 1. The percentages count only purebred dogs
    with an owner, but use all records as the denominator.
    """
    lines_df = read_lines(spark, table_path(tables, "dog_csv_lines"))
    return register.compute_register_metrics(register.read_owners_and_breeds(lines_df))


def rating_regression_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid cereal record with its 80/20 split assignment and the linear model's predicted rating.

    A record is valid if its rating and 11 nutrition features are finite; invalid records are quarantined.
    The model is fitted on the training set only, and predictions are not clipped to the rating scale.
    """
    return rating_regression.run(spark, table_path(tables, "cereal_csv_lines"))


def rating_regression_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the regression job's model parameters, train/test metrics and what-if prediction as one row.

    The what-if food is a steak, which shows how the model behaves on out-of-distribution input.
    """
    with Report(spark, "rating-report") as report:
        source_path = table_path(tables, "cereal_csv_lines")
        valid_df, inference = cereal_intake.read_valid_rows(
            spark, source_path, NUTRITION_FEATURES
        )
        model, train_metrics, test_metrics = rating_regression.fit_and_evaluate(
            cereal_intake.assign_splits(valid_df, DEFAULT_SEED), report
        )
        report.table("Inferred types", ["column", "type"], inference.found()[0].items())
    row_counts = (
        train_metrics.n_rows + test_metrics.n_rows,
        train_metrics.n_rows,
        test_metrics.n_rows,
    )
    metrics = (train_metrics.rmse, train_metrics.r2, test_metrics.rmse, test_metrics.r2)
    return create_local_df(
        spark,
        [
            (
                *row_counts,
                model.intercept,
                model.coefficients,
                *metrics,
                model.predict_one(WHAT_IF_FOOD),
            )
        ],
        "n_usable bigint, n_train bigint, n_test bigint, intercept double, coefficients array<double>, "
        "train_rmse double, train_r2 double, test_rmse double, test_r2 double, what_if_rating double",
    )


def regressor_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the training and test errors of six rating regressors on the same split of the cereal records.

    The models are a decision tree, boosted trees, a random forest, a Gaussian GLM, ordinary least squares and
    isotonic regression on calories. Their test set predictions are saved.
    """
    return regressor_comparison.run(spark, table_path(tables, "cereal_csv_lines"))


def regression_tuning_job(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search 90 linear regression configurations and return their errors, flagging failures and the best one.

    The grid spans five iteration limits, two losses, three penalty strengths and three L1 ratios. Huber loss does not
    support L1, so 30 configurations fail and have null errors. The first with the lowest test RMSE is selected.
    """
    return regression_tuning.run(spark, table_path(tables, "cereal_csv_lines"))


def validated_tuning_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the same grid search on a 60/20/20 split, selecting on the validation set to keep the test error unbiased."""
    return regression_tuning.run(
        spark,
        table_path(tables, "cereal_csv_lines"),
        validation_share=RATING_TEST_FRACTION,
    )


def owner_age_network_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return each labelled register record with its 75/25 split assignment and the network's prediction and loss.

    Breeds and sex are ordinal-encoded in sorted order. Values such as ``NA`` and ``null`` are treated as missing,
    which is a separate category. ``probabilities`` follow the sorted order of the age classes.
    """
    return owner_age.run(spark, table_path(tables, "dog_csv_lines"))
