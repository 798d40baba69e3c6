"""End-to-end tests for the five jobs, covering results, output tables and reports."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pytest import approx

from kibblefit.domain import (
    AGE_CLASS,
    AGE_INPUTS,
    ALL_FEATURES,
    DEFAULT_SEED,
    NUTRITION_FEATURES,
    WHAT_IF_FOOD,
)
from kibblefit.jobs import (
    owner_age,
    rating_regression,
    register,
    regression_tuning,
    regressor_comparison,
)
from kibblefit.jobs.cereal_intake import assign_splits
from kibblefit.models.linear import load_model
from kibblefit.operators.splits import SPLIT_NAMES
from kibblefit.plans.deliveries import whole_jobs
from kibblefit.sources.schemas import NULL_TOKENS
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_csv_files


def run(spark, job, source, output, **options):
    rows = job.run(spark, source, str(output), **options).collect()
    return rows, (output / "report.txt").read_text(encoding="utf-8")


def test_register_job_gives_same_results_from_csv_files(
    spark, awkward_tables, tmp_path
):
    files = write_csv_files(tmp_path / "in", read_rows(awkward_tables, "dog_csv_lines"))
    rows, report = run(spark, register, files, tmp_path / "out")
    assert_same_rows(rows, whole_jobs.dog_register_job(spark, awkward_tables).collect())
    assert_same_rows(rows, spark.read.parquet(f"{tmp_path}/out/register").collect())
    metrics = whole_jobs.dog_register_report(spark, awkward_tables).first()
    for name in (
        "n_records",
        "n_labrador",
        "labrador_pct",
        "n_chihuahua",
        "chihuahua_pct",
    ):
        assert f"{name}={metrics[name]}" in report
    assert f"n_values={metrics.n_owned}, mean={metrics.mean_anzahl}" in report
    assert report.count("schema:") == report.count("first 20 rows") == 2


def test_job_does_not_overwrite_non_empty_output_directory(
    spark, small_tables, tmp_path
):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        register.run(spark, f"{small_tables}/dog_csv_lines.parquet", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_failed_job_writes_error_to_report(spark, small_tables, tmp_path):
    with pytest.raises(ValueError, match="lacks halter_id"):
        register.run(spark, f"{small_tables}/cereal_csv_lines.parquet", str(tmp_path))
    assert "Failed: the header lacks halter_id" in (tmp_path / "report.txt").read_text()


def test_regression_job_outputs_and_metrics(spark, tables, tmp_path):
    rows, report = run(
        spark, rating_regression, f"{tables}/cereal_csv_lines.parquet", tmp_path
    )
    valid = brute.usable_cereal_lines(tables, NUTRITION_FEATURES)
    expected = [
        (
            line["cereal_name"],
            [line[name] for name in NUTRITION_FEATURES],
            line["rating"],
        )
        for line in valid
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    quarantined = spark.read.parquet(f"{tmp_path}/lines/status=quarantined").collect()
    assert len(quarantined) == len(brute.csv_records(tables, "cereal_csv_lines")) - len(
        valid
    )
    assert all(line.line_text and line.reason for line in quarantined)

    x, y, test = (
        np.array(column)
        for column in zip(
            *((row.features, row.rating, row.side == "test") for row in rows)
        )
    )
    fit = brute.least_squares(x[~test], y[~test])
    predicted = brute.predict(fit, x)
    assert abs(test.sum() - len(y) / 5) <= 2 * math.sqrt(len(y))
    assert [row.prediction for row in rows] == approx(predicted, abs=1e-6)

    summary = whole_jobs.rating_regression_report(spark, tables).first()
    metrics = [
        metric(predicted[mask], y[mask])
        for mask in (~test, test)
        for metric in (brute.rmse, brute.r2)
    ]
    assert summary[:3] == (len(y), (~test).sum(), test.sum())
    assert [*summary.coefficients, summary.intercept] == approx([*fit[0], fit[1]])
    assert list(summary[5:]) == approx(
        [*metrics, brute.predict(fit, np.array(WHAT_IF_FOOD))]
    )
    for fragment in (
        "first 5 rows",
        "n_records=",
        "Training side",
        "Test side",
        "intercept",
        "predicted_rating=",
    ):
        assert fragment in report


def test_skip_unknown_excludes_rows_with_missing_markers(
    spark, awkward_tables, tmp_path
):
    rows, _ = run(
        spark,
        rating_regression,
        f"{awkward_tables}/cereal_csv_lines.parquet",
        tmp_path,
        skip_unknown=True,
    )
    x, y = brute.xy(
        brute.usable_cereal_lines(awkward_tables, NUTRITION_FEATURES),
        NUTRITION_FEATURES,
    )
    complete = (x != -1).all(axis=1)
    assert not complete.all()
    assert_same_rows(
        [(row.features, row.rating) for row in rows],
        zip(x[complete].tolist(), y[complete].tolist()),
    )


def test_exact_linear_ratings_leave_only_rounding_error(spark, tmp_path):
    # Synthetic CSV whose ratings are a linear function of the features, rounded to six decimals.
    rng = np.random.default_rng(0)
    x = rng.integers(0, 200, (80, len(NUTRITION_FEATURES)))
    weights = rng.normal(size=len(NUTRITION_FEATURES))
    lines = [
        ",".join(["Oats", *map(str, row), f"{row @ weights + 50:.6f}"]) for row in x
    ]
    (tmp_path / "in.csv").write_text(
        "\r\n".join([",".join(["name", *NUTRITION_FEATURES, "rating"]), *lines])
    )
    rows, report = run(spark, rating_regression, f"{tmp_path}/in.csv", tmp_path / "out")
    assert load_model(spark, f"{tmp_path}/out/model.json").coefficients == approx(
        weights, abs=1e-7
    )
    for split, reported_rmse in zip(
        ("train", "test"), re.findall(r"rmse=([^,]+)", report), strict=True
    ):
        residuals = [row.rating - row.prediction for row in rows if row.side == split]
        assert float(reported_rmse) == approx(brute.rmse(residuals, 0), rel=1e-6, abs=0)


def test_comparison_job(spark, medium_tables, tmp_path):
    rows, _ = run(
        spark,
        regressor_comparison,
        f"{medium_tables}/cereal_csv_lines.parquet",
        tmp_path,
    )
    x, y = brute.xy(
        brute.usable_cereal_lines(medium_tables, ALL_FEATURES), ALL_FEATURES
    )
    test = spark.read.parquet(f"{tmp_path}/test_predictions").toPandas()
    ratings = test["rating"].to_numpy()
    for row in rows:
        assert (row.n_usable, row.n_test) == (len(y), len(test))
        assert [row.test_rmse, row.test_r2] == approx(
            [f(test[row.regressor], ratings) for f in (brute.rmse, brute.r2)]
        )
    errors = {row.regressor: row.train_rmse for row in rows}
    train_df = spark.read.parquet(f"{tmp_path}/lines/status=accepted").where(
        ~F.col("line_id").isin(*test["line_id"])
    )
    assembled_df = VectorAssembler(
        inputCols=list(ALL_FEATURES), outputCol="features"
    ).transform(train_df)
    deviance = (
        GeneralizedLinearRegression(labelCol="rating")
        .fit(assembled_df)
        .summary.deviance
    )
    assert len(errors) == 6 and errors["gaussian_glm"] == approx(
        math.sqrt(deviance / (len(y) - len(test)))
    )
    assert errors["boosted_trees"] < errors["decision_tree"] < errors["isotonic"]
    assert errors["random_forest"] == approx(errors["decision_tree"], rel=0.15)
    assert errors["decision_tree"] == approx(
        brute.rmse(brute.greedy_tree(x, y, x), y), rel=0.15
    )
    assert errors["linear"] == approx(
        brute.rmse(brute.predict(brute.least_squares(x, y), x), y), rel=0.15
    )


def test_tuning_job(spark, tables, tmp_path):
    rows, report = run(
        spark, regression_tuning, f"{tables}/cereal_csv_lines.parquet", tmp_path
    )
    levels = (0.0, 0.5, 1.0)
    grid = itertools.product(
        (1, 10, 100, 1000, 10000), ("squaredError", "huber"), levels, levels
    )
    assert [row[:5] for row in rows] == [
        (index, *params) for index, params in enumerate(grid, start=1)
    ]
    failed = [row for row in rows if row.loss == "huber" and row.elastic_net > 0]
    fitted = [row for row in rows if row not in failed]
    assert {row[5:] for row in failed} == {("failed", None, None, False)} and {
        row.status for row in fitted
    } == {"ok"}
    assert (
        report.count("Skipped") == report.count("only the L2 penalty") == 30
        and "Best setting" in report
    )

    errors = {row[1:5]: row.train_rmse for row in fitted}
    assert {
        error for params, error in errors.items() if params[1:3] == ("squaredError", 0)
    } == {min(errors.values())}
    for l1_ratio in levels:
        assert all(
            np.diff(
                [
                    errors[10000, "squaredError", reg_param, l1_ratio]
                    for reg_param in levels
                ]
            )
            > 0
        )
    assert errors[1, "huber", 0, 0] != errors[10000, "huber", 0, 0]
    assert [row for row in rows if row.is_best] == [
        min(fitted, key=lambda row: row.test_rmse)
    ]


def test_tuning_with_validation_split_holds_out_test_split(spark, tables, tmp_path):
    rows, _ = run(
        spark,
        regression_tuning,
        f"{tables}/cereal_csv_lines.parquet",
        tmp_path,
        validation_share=0.2,
    )
    assert_same_rows(rows, whole_jobs.validated_tuning_job(spark, tables).collect())
    (best,) = [row for row in rows if row.is_best]
    assert best == min(
        (row for row in rows if row.status == "ok"), key=lambda row: row.validation_rmse
    )

    lines = assign_splits(
        spark.read.parquet(f"{tmp_path}/lines/status=accepted"), DEFAULT_SEED, 0.2
    ).collect()
    assert len(lines) == len(brute.usable_cereal_lines(tables, ALL_FEATURES))
    splits = [
        brute.xy([line for line in lines if line.side == split], ALL_FEATURES)
        for split in SPLIT_NAMES
    ]
    model = load_model(spark, f"{tmp_path}/model.json")
    for row, fit in (
        (rows[0], brute.least_squares(*splits[0])),
        (best, (model.coefficients, model.intercept)),
    ):
        errors = [brute.rmse(brute.predict(fit, x), y) for x, y in splits]
        assert [row.train_rmse, row.validation_rmse, row.test_rmse] == approx(errors)


def test_owner_age_job(spark, tables, tmp_path):
    rows, report = run(spark, owner_age, f"{tables}/dog_csv_lines.parquet", tmp_path)
    columns = (*AGE_INPUTS, AGE_CLASS)
    records = brute.csv_records(tables, "dog_csv_lines")
    lines = [
        tuple(None if line[name] in NULL_TOKENS else line[name] for name in columns)
        for line in records
    ]
    assert Counter(row[:4] for row in rows) == Counter(
        line for line in lines if line[-1] is not None
    )

    codes = brute.code_lists(rows)
    train = [row for row in rows if row.side == "train"]
    assert len(rows) - len(train) == math.ceil(len(rows) / 4)
    for row in rows:
        assert row.actual_code == codes[AGE_CLASS][row[AGE_CLASS]]
        assert (
            row.predicted_class == list(codes[AGE_CLASS])[np.argmax(row.probabilities)]
        )
        assert math.isclose(
            row.loss, -math.log(row.probabilities[row.actual_code]), abs_tol=1e-9
        )
    assert np.mean([row.loss for row in train]) <= 1.01 * brute.logistic_loss(
        train, train, codes
    )
    assert f"n_train={len(train)}, n_test={len(rows) - len(train)}" in report
    for fragment in (
        "Age classes",
        "log_loss=",
        "accuracy=",
        "mse=",
        "One test line",
        "predicted_class=",
    ):
        assert fragment in report
    assert "Coded lines, first 5 rows" in report and "n_features=3" in report
    n_passes = int(re.search(r"n_passes=(\d+)", report)[1])
    assert (
        len(report.split("Loss after each pass:\n")[1].split("\n\n")[0].splitlines())
        == n_passes + 2
    )
