"""Sorted label encoding: a column's distinct values are numbered from 0 in ascending order, with null last.

Vocabularies are stored as a DataFrame, so there is no limit on cardinality. They are broadcast only when
their measured size allows it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.functions.expressions import quoted
from kibblefit.operators.frames import unpivot_columns
from kibblefit.operators.joins import count_by, lookup_join
from kibblefit.operators.running import add_row_numbers, add_running_totals
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure, row_bytes
from kibblefit.sources import storage

_SCHEMA = "column_name string, code int, category string, n_rows bigint"


def code_column(column: str) -> str:
    return f"{column}_code"


@dataclass(frozen=True)
class Vocabularies:
    """Category-to-code mappings for several string columns.

    ``table`` has ``column_name``, ``code``, ``category`` and ``n_rows``; ``lists`` maps each column to its vocabulary.
    """

    table: DataFrame
    lists: dict[str, SizedFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight_col: str | None = None
    ) -> Vocabularies:
        """Fit all ``columns`` in one scan, in code point order. ``n_rows`` is weighted by ``weight_col`` if given."""
        unpivoted_df = unpivot_columns(
            df, columns, "string", keep=[weight_col] if weight_col else []
        )
        count_expr = F.sum(weight_col) if weight_col else F.count("*")
        value_counts = _measure_vocabularies(
            unpivoted_df.groupBy("column_name", "value").agg(
                count_expr.alias("n_rows")
            ),
            columns,
        )
        indexed_values = add_row_numbers(value_counts, ["column_name"], "value", "code")
        vocab_df = indexed_values.rows.selectExpr(
            "column_name", "int(code) AS code", "value AS category", "n_rows"
        )
        return cls._sized_like(value_counts, vocab_df, columns)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> Vocabularies:
        sized_vocab = _measure_vocabularies(
            spark.read.schema(_SCHEMA).parquet(path), columns
        )
        return cls._sized_like(sized_vocab, sized_vocab.rows, columns)

    @classmethod
    def _sized_like(
        cls, sized_vocab: SizedFrame, vocab_df: DataFrame, columns: Sequence[str]
    ) -> Vocabularies:
        """Size each vocabulary separately, so that a large one does not prevent broadcasting the small ones."""
        vocab_by_column = {}
        for name in columns:
            codes_df = vocab_df.filter(F.col("column_name") == name).select(
                "category", "code"
            )
            vocab_by_column[name] = SizedFrame(
                codes_df,
                sized_vocab.figures[f"rows of {name}"],
                sized_vocab.figures[f"bytes of {name}"],
            )
        return cls(vocab_df, vocab_by_column)

    @property
    def sizes(self) -> dict[str, int]:
        """The vocabulary size of each column."""
        return {name: vocab.n_rows for name, vocab in self.lists.items()}

    def save(self, path: str) -> DataFrame:
        """Write the vocabularies to a new table and return it as a DataFrame."""
        return storage.write_table(self.table, path)

    def encode(
        self, df: DataFrame, columns: Sequence[str], *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``<column>_code`` for each column. Unseen values, including an unseen null, get a null code."""
        return self._look_up(df, {name: name for name in columns}, spread_by)

    def decode(
        self, df: DataFrame, columns: Sequence[str], *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add each column by decoding its ``<column>_code``. Unknown codes decode to null."""
        return self._look_up(
            df, {name: code_column(name) for name in columns}, spread_by
        )

    def _look_up(
        self, df: DataFrame, join_keys: Mapping[str, str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Left-join each column's vocabulary on its join key, which is either the column or its code."""
        joined_df = df
        for name, key in join_keys.items():
            vocab = replace(
                self.lists[name],
                rows=self.lists[name].rows.toDF(name, code_column(name)),
            )
            counts_df = None if vocab.fits_broadcast else count_by(df, [key], "_rows")
            joined_df = lookup_join(
                joined_df,
                vocab,
                [key],
                spread_by=spread_by,
                how="left",
                match_nulls=True,
                key_counts=counts_df,
            )
        return joined_df


def encode_key(
    df: DataFrame, key_col: str, output_col: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``output_col``, the sorted label encoding of an integer key whose cardinality may equal the row count.

    Distinct keys are stored in a bitmap, with 64 consecutive keys per word. A key's code is the number of set bits
    before its own, so the table that is sorted and joined back has up to 64 times fewer rows than there are keys.
    """
    key_sql = f"bigint({quoted(key_col)})"
    bit_offset_sql = f"int({key_sql} & 63)"
    keyed_df = df.withColumn("_word", F.expr(f"shiftright({key_sql}, 6)"))
    bitmap = checkpoint_and_measure(
        keyed_df.groupBy("_word")
        .agg(
            F.expr(f"coalesce(bit_or(shiftleft(1L, {bit_offset_sql})), 0L)").alias(
                "_bits"
            ),
            F.count("*").alias("_rows"),
        )
        .withColumn("_keys", F.bit_count("_bits"))
    )
    ranked_df = add_running_totals(bitmap, [], "_word", ["_keys"]).select(
        "_word", "_bits", "_keys_before"
    )
    word_counts_df = bitmap.rows.select("_word", "_rows")
    joined_df = lookup_join(
        keyed_df,
        bitmap.bounding(ranked_df),
        ["_word"],
        spread_by=spread_by,
        match_nulls=True,
        key_counts=word_counts_df,
    )
    code = F.expr(
        f"_keys_before + coalesce(bit_count(_bits & ~shiftleft(-1L, {bit_offset_sql})), 0)"
    )
    return joined_df.withColumn(output_col, code).drop(*ranked_df.columns)


def _measure_vocabularies(vocab_df: DataFrame, columns: Sequence[str]) -> SizedFrame:
    """Measure all vocabularies in one pass, recording the metrics ``rows of <column>`` and ``bytes of <column>``."""
    metrics, row_size = {}, row_bytes(vocab_df)
    for name in columns:
        matches_column = F.col("column_name") == name
        metrics[f"rows of {name}"] = F.count_if(matches_column)
        metrics[f"bytes of {name}"] = F.coalesce(
            F.sum(F.when(matches_column, row_size)), F.lit(0)
        )
    return checkpoint_and_measure(vocab_df, **metrics)
