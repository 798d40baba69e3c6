"""Read CSV input as one row per line: ``line_id``, ``file_name``, ``is_header`` and ``line_text``.

Working from raw lines rather than parsed files lets a job report rejected lines verbatim, and gives
every line a unique ID to key random splits on, even when two lines have identical text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.operators.joins import lookup_join
from kibblefit.operators.layout import repartition_small_scan
from kibblefit.operators.running import add_running_totals
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.sources.schemas import LINES_SCHEMA


def is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a ``.parquet`` table of raw lines, or from a CSV file, directory or glob."""
    if is_line_table(path):
        return from_line_table(
            repartition_small_scan(
                spark.read.schema(LINES_SCHEMA).parquet(path), "line_id"
            )
        )
    return _ingest_text_files(spark, path)


def from_line_table(df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame with ``LINES_SCHEMA`` to lines, stripping a trailing carriage return."""
    return df.selectExpr(
        "line_id",
        "file_name",
        "line_no = 1 AS is_header",
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line_text",
    )


def _ingest_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and number their lines from 1 in path order, regardless of how Spark splits them into blocks.

    The scan is checkpointed first because a rescan could split the files differently, for example after executor
    loss. Spark's cleaner can remove the checkpoint after the job. Block offsets are then joined on a hash of the
    block name, which keeps the lookup table small enough to broadcast for a million blocks.
    """
    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.concat_ws(
            " ", "_metadata.file_path", F.lpad("_metadata.file_block_start", 20, "0")
        ).alias("block"),
        (F.col("_metadata.file_block_start") == 0).alias("opens_file"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    checkpointed_df = checkpoint_and_measure(raw_df).rows
    blocks = checkpoint_and_measure(
        checkpointed_df.groupBy("block").agg(
            F.min("position").alias("start"), F.count("*").alias("lines")
        )
    )
    block_hash = F.xxhash64("block").alias("block_hash")
    offsets = add_running_totals(blocks, [], "block", ["lines"]).select(
        block_hash, "start", "lines_before"
    )
    lines = repartition_small_scan(checkpointed_df, "position").select("*", block_hash)
    return lookup_join(
        lines, blocks.bounding(offsets), ["block_hash"], spread_by=["position"]
    ).selectExpr(
        "lines_before + position - start + 1 AS line_id",
        "file_name",
        "opens_file AND position = start AS is_header",
        "line_text",
    )
