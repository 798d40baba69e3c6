"""Train, evaluate and explain a small neural network that predicts owner age class from a dog's breeds and sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import AGE_CLASS, AGE_INPUTS, AGE_TEST_FRACTION, DEFAULT_SEED
from kibblefit.models.classifier import WEIGHT, Classifier, count_distinct_combinations
from kibblefit.models.network import NetworkSettings
from kibblefit.operators.encoding import Vocabularies, code_column
from kibblefit.operators.splits import (
    SPLIT_COL,
    TEST,
    TRAIN,
    sample_one_row,
    split_exactly,
)
from kibblefit.report import Report
from kibblefit.sources import storage
from kibblefit.sources.delimited import read_by_header
from kibblefit.sources.lines import read_lines
from kibblefit.sources.schemas import DOG_CSV_LAYOUT, NULL_TOKENS

_COLUMNS = (*AGE_INPUTS, AGE_CLASS)
_PREVIEW_ROWS = 5


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    one_hot: bool = False,
) -> DataFrame:
    """Write ``<output>/model`` and ``<output>/predictions``, and return one prediction per row with an age class.

    Vocabularies are fitted on both splits so that every test row can be scored. Features are ordinal-encoded
    by default; ``one_hot`` switches to one-hot encoding, which predicts much better.
    """
    with Report(spark, "owner-age", output) as report:
        raw_df = read_by_header(
            read_lines(spark, source), DOG_CSV_LAYOUT, _COLUMNS, NULL_TOKENS
        )
        labelled_df = raw_df.filter(F.col(AGE_CLASS).isNotNull()).select(
            "line_id", *_COLUMNS
        )
        stored_df = storage.write_table(labelled_df, f"{report.folder}/lines")
        report.lap("Read the input")

        dogs = split_exactly(stored_df, "line_id", AGE_TEST_FRACTION, seed)
        combination_counts = count_distinct_combinations(dogs, [SPLIT_COL, *_COLUMNS])
        vocabs = Vocabularies.fit(combination_counts.rows, _COLUMNS, WEIGHT)
        settings = NetworkSettings(one_hot=one_hot, seed=seed)
        encoded_df = vocabs.encode(stored_df, _COLUMNS, spread_by=["line_id"]).select(
            *map(code_column, _COLUMNS)
        )
        report.preview("Coded lines", encoded_df, _PREVIEW_ROWS)
        n_features, *_, n_classes = settings.widths(
            [vocabs.sizes[name] for name in AGE_INPUTS], vocabs.sizes[AGE_CLASS]
        )
        report.figures("Network", n_features=n_features, n_classes=n_classes)
        report.lap("Split the lines and coded their values")

        train_counts = combination_counts.bounding(
            combination_counts.rows.filter(F.col(SPLIT_COL) == TRAIN)
        )
        classifier = Classifier.train(
            train_counts, vocabs, AGE_INPUTS, AGE_CLASS, settings
        )
        classifier.save(spark, f"{report.folder}/model")
        report.lap("Trained the network")

        evaluated_df = classifier.judge(
            classifier.predict(dogs, spread_by=["line_id"])
        ).drop("scored")
        predictions = storage.write_table(evaluated_df, f"{report.folder}/predictions")
        _report_test_results(
            classifier, predictions.filter(F.col(SPLIT_COL) == TEST), report, seed
        )
        report.lap("Stored and judged the predictions")
    return predictions.select(
        *_COLUMNS, "actual_code", SPLIT_COL, "probabilities", "predicted_class", "loss"
    )


def _report_test_results(
    classifier: Classifier, test_df: DataFrame, report: Report, seed: int
) -> None:
    metrics = classifier.evaluate(test_df)
    network = classifier.network
    report.table("Age classes", ["code", AGE_CLASS], enumerate(classifier.classes))
    report.figures(
        "Split", n_train=network.n_rows if network else 0, n_test=metrics.pop("n_used")
    )
    if network:
        losses = network.losses
        report.table("Loss after each pass", ["pass", "loss"], enumerate(losses))
        report.figures(
            "Training side",
            n_passes=len(losses) - 1,
            untrained_loss=losses[0],
            trained_loss=losses[-1],
        )
    report.figures("Test side", **metrics)
    for example in (
        sample_one_row(test_df, "line_id", seed).drop("n_candidates").collect()
    ):
        report.figures("One test line", **example.asDict())
