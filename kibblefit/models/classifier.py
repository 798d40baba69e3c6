"""A classifier for string columns that trains, saves and applies its vocabularies and neural network together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.functions.aggregates import classification_metrics
from kibblefit.functions.expressions import literal_array, quoted
from kibblefit.functions.scores import argmax
from kibblefit.models.network import Network, NetworkSettings, train_network
from kibblefit.models.wide_network import WideNetwork, train_wide_network
from kibblefit.operators.encoding import Vocabularies, code_column
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure
from kibblefit.session import BROADCAST_BYTES, get_max_collect_bytes
from kibblefit.sources import storage

WEIGHT = "n_rows"

_PARAMETER_BYTES = 8


def count_distinct_combinations(df: DataFrame, columns: Sequence[str]) -> SizedFrame:
    """Count the rows for each distinct combination of ``columns``. These counts are sufficient for training."""
    return checkpoint_and_measure(count_by(df, columns, WEIGHT))


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier that predicts ``target`` from the categorical ``inputs``.

    ``classes`` holds the target values ordered by code. ``network`` is None if there were no training rows.
    """

    inputs: tuple[str, ...]
    target: str
    classes: list[str]
    codes: Vocabularies
    network: Network | WideNetwork | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        target: str,
        settings: NetworkSettings | None = None,
    ) -> Classifier:
        """Fit the vocabularies and network on rows with a non-null ``target``, scanning ``df`` once."""
        columns = [*inputs, target]
        counts = count_distinct_combinations(
            df.filter(F.col(target).isNotNull()), columns
        )
        vocabs = Vocabularies.fit(counts.rows, columns, WEIGHT)
        return cls.train(counts, vocabs, inputs, target, settings or NetworkSettings())

    @classmethod
    def train(
        cls,
        counts: SizedFrame,
        vocabs: Vocabularies,
        inputs: Sequence[str],
        target: str,
        settings: NetworkSettings,
    ) -> Classifier:
        """Train on labelled rows aggregated by :func:`count_distinct_combinations`. ``vocabs`` must cover those rows.

        Inputs may have any cardinality: one-hot weights too large to broadcast are joined as a table instead.
        The classes must fit within the broadcast limit, since every prediction includes all of them.
        """
        columns = [*inputs, target]
        max_bytes = get_max_collect_bytes(counts.rows.sparkSession)
        if vocabs.lists[target].n_bytes > max_bytes:
            raise ValueError(
                f"the {vocabs.sizes[target]} classes of {target} take more than {BROADCAST_BYTES}"
            )
        encoded_df = vocabs.encode(counts.rows, columns, spread_by=columns).select(
            *map(code_column, columns), WEIGHT
        )
        sizes = [vocabs.sizes[column] for column in inputs]
        is_wide = (
            settings.one_hot
            and settings.n_parameters(sizes, vocabs.sizes[target]) * _PARAMETER_BYTES
            > max_bytes
        )
        train_fn = train_wide_network if is_wide else train_network
        network = train_fn(
            encoded_df, counts.n_rows, sizes, vocabs.sizes[target], settings
        )
        classes = [
            category
            for _, category in sorted(
                vocabs.lists[target].rows.select("code", "category").collect()
            )
        ]
        return cls(tuple(inputs), target, classes, vocabs, network)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        document = storage.read_json(spark, f"{path}/network.json")
        vocabs = Vocabularies.load(
            spark, f"{path}/code_lists", [*document["inputs"], document["target"]]
        )
        network = document["network"] and Network.from_document(document["network"])
        if storage.exists(spark, f"{path}/first_layer"):
            network = WideNetwork(spark.read.parquet(f"{path}/first_layer"), network)
        return cls(
            tuple(document["inputs"]),
            document["target"],
            document["classes"],
            vocabs,
            network,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the network and vocabularies to a new ``path``."""
        is_wide = isinstance(self.network, WideNetwork)
        network = (
            self.network
            and (self.network.head if is_wide else self.network).to_document()
        )
        document = {
            "inputs": self.inputs,
            "target": self.target,
            "classes": self.classes,
            "network": network,
        }

        def write(directory: str) -> None:
            self.codes.save(f"{directory}/code_lists")
            storage.write_json_atomically(spark, f"{directory}/network.json", document)
            if is_wide:
                storage.write_table(
                    self.network.first_layer, f"{directory}/first_layer"
                )

        storage.write_atomically(spark, path, write)

    def predict(self, df: DataFrame, *, spread_by: Sequence[str]) -> DataFrame:
        """Add the encoded input columns, ``scored``, ``probabilities`` and ``predicted_class``.

        A one-hot network encodes unseen categories as all zeros. Ordinal encoding cannot represent them, so in
        that mode the row is not scored and both ``probabilities`` and ``predicted_class`` are null.

        Each distinct input combination is scored once and joined back, so ``df`` is scanned twice.
        """
        counts_df = count_distinct_combinations(df, self.inputs).rows
        scored = checkpoint_and_measure(
            self.predict_row_by_row(counts_df.drop(WEIGHT), spread_by=self.inputs)
        )
        return lookup_join(
            df,
            scored,
            self.inputs,
            spread_by=spread_by,
            match_nulls=True,
            key_counts=counts_df,
        )

    def predict_row_by_row(
        self, df: DataFrame, *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`predict`, but in a single scan without checkpointing. Suitable for streaming micro-batches."""
        encoded_df = self.codes.encode(df, self.inputs, spread_by=spread_by)
        if self.network is None:
            scored_df = encoded_df.withColumn(
                "probabilities", F.lit(None).cast("array<double>")
            )
        else:
            scored_df = self.network.score(
                encoded_df,
                [quoted(code_column(name)) for name in self.inputs],
                spread_by,
            )
        probabilities = F.col("probabilities")
        predicted_class = F.get(
            literal_array(self.classes, "string"), argmax(probabilities)
        )
        return scored_df.withColumns(
            {"scored": probabilities.isNotNull(), "predicted_class": predicted_class}
        )

    def judge(self, predictions_df: DataFrame) -> DataFrame:
        """Add ``actual_code`` and the per-row log ``loss``. Both are null if the label was not seen in training."""
        position = F.array_position(
            literal_array(self.classes, "string"), F.col(self.target)
        )
        encoded_df = predictions_df.withColumn(
            "actual_code", F.when(position > 0, position - 1).cast("int")
        )
        return encoded_df.withColumn(
            "loss", F.abs(F.log(F.get("probabilities", "actual_code")))
        )

    def evaluate(self, loss_df: DataFrame) -> dict[str, float | None]:
        """Compute metrics over the labelled rows in the output of :meth:`judge`.

        Returns ``n_used``, ``log_loss``, ``accuracy``, ``mse`` and ``n_without_loss``. Unscored rows and rows with
        an unseen class count as misclassified. Their loss is null, so only ``log_loss`` and ``mse`` exclude them.
        """
        probabilities = F.col("probabilities")
        loss = F.col("loss")
        metrics = classification_metrics(
            F.col("actual_code"), argmax(probabilities), probabilities, loss
        )
        labelled_df = loss_df.filter(F.col(self.target).isNotNull())
        return (
            labelled_df.agg(*metrics, F.count_if(loss.isNull()).alias("n_without_loss"))
            .first()
            .asDict()
        )
