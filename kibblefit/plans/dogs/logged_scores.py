"""Evaluation of the raw class scores logged by externally deployed age models.

The scores are logits, in the sorted order of the register's age classes. Logged rows are deduplicated, and a row
is evaluated only if it has one finite score per class and its dog has an age class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibblefit.domain import AGE_CLASS, AGE_INPUTS
from kibblefit.functions.aggregates import classification_metrics
from kibblefit.functions.expressions import percent
from kibblefit.functions.scores import (
    argmax,
    cross_entropy,
    softmax,
    top_probability,
    is_valid_score_array,
)
from kibblefit.operators.encoding import Vocabularies, code_column
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.plans.dogs.inputs import read_labelled_dogs
from kibblefit.sources.tables import read_table

_LABEL_CODE_COL = code_column(AGE_CLASS)


def softmax_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Convert logged scores to probabilities and a predicted class, or null if any score is missing or non-finite.

    The softmax is numerically stable for arbitrarily large scores. Ties resolve to the first class.
    """
    scores = F.col("scores")
    return (
        read_table(spark, tables, "age_scores")
        .select(
            "score_id", F.when(is_valid_score_array(scores), scores).alias("scores")
        )
        .dropDuplicates(["score_id"])
        .select(
            "score_id",
            softmax(scores).alias("probabilities"),
            argmax(scores).alias("predicted_code"),
        )
    )


def explain_age_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid logged prediction with its features, actual and predicted class, confidence and loss.

    ``confidence`` is the predicted class's probability and ``loss`` is the cross-entropy of the actual class.
    """
    predictions_df, label_vocab = _read_logged_predictions(spark, tables)
    scores = F.col("scores")
    evaluated_df = label_vocab.encode(
        predictions_df, [AGE_CLASS], spread_by=["score_id"]
    ).select(
        "score_id",
        *AGE_INPUTS,
        F.col(AGE_CLASS).alias("actual_class"),
        argmax(scores).alias(_LABEL_CODE_COL),
        top_probability(scores).alias("confidence"),
        cross_entropy(scores, F.col(_LABEL_CODE_COL)).alias("loss"),
    )
    return label_vocab.decode(evaluated_df, [AGE_CLASS], spread_by=["score_id"]).select(
        "score_id",
        *AGE_INPUTS,
        "actual_class",
        F.col(AGE_CLASS).alias("predicted_class"),
        "confidence",
        "loss",
    )


def age_score_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's cross-entropy, accuracy and mean squared error between class code and probabilities."""
    predictions_df, label_vocab = _read_logged_predictions(spark, tables)
    scores = F.col("scores")
    label = F.col(_LABEL_CODE_COL)
    metrics = classification_metrics(
        label, argmax(scores), softmax(scores), cross_entropy(scores, label)
    )
    return (
        label_vocab.encode(predictions_df, [AGE_CLASS], spread_by=["score_id"])
        .groupBy("model_name")
        .agg(*metrics)
    )


def age_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's confusion matrix as counts and percentages.

    Percentages sum to 100 for each model and actual class.
    """
    predictions_df, label_vocab = _read_logged_predictions(spark, tables)
    pairs_df = predictions_df.select(
        "model_name",
        F.col(AGE_CLASS).alias("actual_class"),
        argmax(F.col("scores")).alias(_LABEL_CODE_COL),
    )
    counts_df = label_vocab.decode(
        count_by(pairs_df, pairs_df.columns, "n_used"),
        [AGE_CLASS],
        spread_by=pairs_df.columns,
    )
    n_actual = F.sum("n_used").over(Window.partitionBy("model_name", "actual_class"))
    return counts_df.select(
        "model_name",
        "actual_class",
        F.col(AGE_CLASS).alias("predicted_class"),
        "n_used",
        percent(F.col("n_used"), n_actual).alias("actual_pct"),
    )


def age_score_calibration(
    spark: SparkSession, tables: str, n_bins: int = 10
) -> DataFrame:
    """Measure each model's calibration by comparing mean confidence with accuracy in each confidence bin.

    With the default ten bins, ``band`` 0 covers confidence below 0.1 and ``band`` 9 covers 0.9 and above.
    """
    predictions_df, label_vocab = _read_logged_predictions(spark, tables)
    scores = F.col("scores")
    evaluated_df = label_vocab.encode(
        predictions_df, [AGE_CLASS], spread_by=["score_id"]
    ).select(
        "model_name",
        top_probability(scores).alias("confidence"),
        (argmax(scores) == F.col(_LABEL_CODE_COL)).alias("is_right"),
    )
    confidence_bin = (
        F.least(F.floor(n_bins * F.col("confidence")), F.lit(n_bins - 1))
        .cast("int")
        .alias("band")
    )
    return evaluated_df.groupBy("model_name", confidence_bin).agg(
        F.count("*").alias("n_used"),
        F.avg("confidence").alias("confidence"),
        F.avg(F.col("is_right").cast("double")).alias("accuracy"),
    )


def _read_logged_predictions(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, Vocabularies]:
    """Return deduplicated rows with one finite score per class, joined to labelled dogs, and the label vocabulary."""
    dogs_df = read_labelled_dogs(spark, tables).select(
        "entry_id", *AGE_INPUTS, AGE_CLASS
    )
    label_vocab = Vocabularies.fit(dogs_df, [AGE_CLASS])
    scores_df = read_table(spark, tables, "age_scores").filter(
        F.col("entry_id").isNotNull()
    )
    valid_df = scores_df.filter(
        (F.size("scores") == label_vocab.sizes[AGE_CLASS])
        & is_valid_score_array(F.col("scores"))
    )
    predictions_df = lookup_join(
        valid_df.dropDuplicates(["score_id"]),
        dogs_df,
        ["entry_id"],
        spread_by=["score_id"],
        key_counts=count_by(scores_df, ["entry_id"], "n"),
    )
    return predictions_df, label_vocab
