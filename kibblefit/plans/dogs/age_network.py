"""Training and inference for the neural network that predicts an owner's age class from a dog's breeds and sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import AGE_CLASS, AGE_INPUTS
from kibblefit.models.classifier import Classifier
from kibblefit.models.network import NetworkSettings
from kibblefit.operators.frames import create_local_df
from kibblefit.operators.joins import count_by
from kibblefit.plans.dogs.inputs import (
    read_dogs,
    read_labelled_dogs,
    read_unique_arrivals,
)
from kibblefit.report import Report
from kibblefit.sources import storage


def age_frequency_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent age class and the minimum achievable loss for each feature combination.

    ``least_loss`` is the entropy of the combination's age class distribution. Ties are broken by class name.
    """
    class_count, n_dogs = F.col("n"), F.sum("n")
    entropy = F.log(n_dogs) - F.sum(class_count * F.log(class_count)) / n_dogs
    return (
        count_by(read_labelled_dogs(spark, tables), [*AGE_INPUTS, AGE_CLASS], "n")
        .groupBy(*AGE_INPUTS)
        .agg(
            n_dogs.alias("n_dogs"),
            F.min(F.struct(-class_count, AGE_CLASS))[AGE_CLASS].alias("top_class"),
            F.max(class_count).alias("n_top"),
            F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("least_loss"),
        )
    )


def age_network_training_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the network's mean loss over all labelled dogs before training and after each epoch.

    Training stops when the loss plateaus, or after at most 1,000 epochs.
    """
    classifier = Classifier.fit(read_dogs(spark, tables), AGE_INPUTS, AGE_CLASS)
    network = classifier.network
    losses = network.losses if network else []
    epoch_metrics = [
        (epoch, network.n_rows, len(classifier.classes), loss)
        for epoch, loss in enumerate(losses)
    ]
    return create_local_df(
        spark,
        epoch_metrics,
        "pass_no int, n_train bigint, n_classes int, train_loss double",
    )


def age_network_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Predict class probabilities for each new registration using a network with one-hot encoded breeds and sex.

    The network is trained on the register only; unseen categories contribute nothing to a prediction. Loss and
    accuracy on labelled registrations are written to the report, with unseen labels counted as misclassified.
    """
    with Report(spark, "one-hot-network") as report:
        classifier = Classifier.fit(
            read_dogs(spark, tables),
            AGE_INPUTS,
            AGE_CLASS,
            NetworkSettings(one_hot=True),
        )
        arrivals_df = read_unique_arrivals(spark, tables, [*AGE_INPUTS, AGE_CLASS])
        evaluated_df = classifier.judge(
            classifier.predict(arrivals_df, spread_by=["arrival_id"])
        )
        output_df = evaluated_df.select(
            "arrival_id",
            AGE_CLASS,
            "probabilities",
            "predicted_class",
            "actual_code",
            "loss",
        )
        saved_df = storage.write_table(output_df, f"{report.folder}/predictions")
        report.figures("Labelled arrivals", **classifier.evaluate(saved_df))
    return saved_df.drop("actual_code", "loss").withColumnRenamed(
        AGE_CLASS, "actual_class"
    )


def predict_missing_owner_age(spark: SparkSession, tables: str) -> DataFrame:
    """Return each dog's class probabilities and impute missing age classes with the predicted class.

    A dog whose breed or sex is absent from the labelled data is not ``scored``, and its age class is not imputed.
    """
    dogs_df = read_dogs(spark, tables).select("entry_id", *AGE_INPUTS, AGE_CLASS)
    predictions_df = Classifier.fit(dogs_df, AGE_INPUTS, AGE_CLASS).predict(
        dogs_df, spread_by=["entry_id"]
    )
    imputed_class = F.coalesce(AGE_CLASS, "predicted_class").alias("filled_class")
    return predictions_df.select(
        "entry_id", AGE_CLASS, "scored", "probabilities", imputed_class
    )
