"""Corpus table readers and shared operator helpers for materializing, sampling and filtering rows."""

from __future__ import annotations

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.llm.batches import clean_text
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.sources import storage
from kibblefit.sources.tables import table_path

# Composite key that distinguishes rows sharing an id; rows that match on both columns are duplicates.
ROW_KEY = ("doc_id", "text_key")

_N_FOLDS = 5
_LEVELS_PER_DOUBLING = 64
_SMALL_SCAN_BYTES = 64 * 1024**2


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, tables_dir, "documents"))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a document scan only if it reads a few small files, which would otherwise leave cores idle."""
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) < cores
        and sum(storage.get_size_bytes(spark, unquote(file)) for file in files)
        < _SMALL_SCAN_BYTES
    )
    return scan.repartition(cores, "doc_id") if is_small else scan


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), clean_text("text").alias("text"))


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def held_out() -> Column:
    """Flag the 20% of ids in the holdout set, which no model may train on. A null id gives null."""
    return (F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS == 0).alias("held_out")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def random_passage(n_chars: int, seed: int) -> Column:
    """Extract up to ``n_chars`` of a document's text, at an offset determined by its id and the seed."""
    text = clean_text("text")
    start = uniform(seed, "doc_id", F.lit("passage")) * F.greatest(
        F.length(text) - n_chars, F.lit(0)
    )
    return F.substr(text, start.cast("int") + 1, F.lit(n_chars)).alias("text")


def lowest(rows: DataFrame, priority: Column, max_rows: int) -> DataFrame:
    """Select close to, but at most, ``max_rows`` rows with the lowest ``priority``, one per priority value.

    ``priority`` must be non-negative. The cutoff comes from a log-scale histogram that reads only the columns the
    priority depends on. This avoids a global sort, reads the text once, and shuffles only the selected rows.
    """
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2(priority + 2.0**-64))
    histogram = sorted(rows.groupBy(bucket).count().collect())
    running_totals = accumulate(count for _, count in histogram)
    max_bucket = max(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total <= max_rows
        ),
        default=None,
    )
    selected = rows.filter(bucket <= F.lit(max_bucket)).select(
        priority.alias("priority"), F.struct("*").alias("row")
    )
    return selected.groupBy("priority").agg(F.min("row").alias("row")).select("row.*")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared scratch storage, so they survive executor loss."""
    return storage.write_table(
        rows, storage.new_scratch_path(rows.sparkSession, purpose)
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``keep_flags``, preserving all columns.

    ``keep_flags`` has :data:`ROW_KEY` and ``kept`` for each row of ``docs``, and keeps none, one or all of each set
    of duplicate rows. Only keys with a dropped row are joined to the documents, so no text is shuffled as long as
    there are few such keys.
    """
    flags_by_key = keep_flags.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), F.min("kept").alias("all_kept")
    )
    keys_with_drops = checkpoint_and_measure(
        flags_by_key.filter(~F.col("all_kept")).drop("all_kept"),
        n_repeated=F.count_if("kept"),
    )
    keyed_docs = docs.select(doc_id(), text_key(), F.struct("*").alias("row"))
    flagged_docs = lookup_join(
        keyed_docs,
        keys_with_drops,
        ROW_KEY,
        spread_by=ROW_KEY,
        how="left",
        match_nulls=True,
    )
    kept_docs = flagged_docs.filter(F.col("kept").isNull())
    if keys_with_drops.figures["n_repeated"]:
        kept_docs = kept_docs.unionByName(
            flagged_docs.filter("kept").dropDuplicates(list(ROW_KEY))
        )
    return kept_docs.select("row.*")
