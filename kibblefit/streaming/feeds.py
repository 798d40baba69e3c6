"""Streaming feed readers and message deduplication."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import measured_in_cache
from kibblefit.sources import storage
from kibblefit.sources.lines import from_line_table, is_line_table
from kibblefit.sources.schemas import LINES_SCHEMA, TABLE_SCHEMAS, CsvLayout
from kibblefit.sources.tables import table_path

# Cap the files per micro-batch so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing files and any files later added to its directory."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(_to_stream_path(spark, table_path(tables_dir, name)))
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from a ``.parquet`` table of raw lines, or from CSV files.

    Text streams have no line numbers, so headers are detected by an exact match with the layout's header.
    :func:`with_header_check` flags the files that start with any other line.
    """
    reader = _build_stream_reader(spark, files_per_batch)
    stream_path = _to_stream_path(spark, path)
    if is_line_table(path):
        return from_line_table(reader.schema(LINES_SCHEMA).parquet(stream_path)).drop(
            "line_id"
        )
    return reader.text(stream_path).select(
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("value") == ",".join(layout.header)).alias("is_header"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("file_path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
    )


@contextmanager
def with_header_check(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield a :func:`stream_lines` batch with ``other_header`` true on all lines of files without the expected header.

    CSV batches contain whole files. A raw line table may split a file across batches, so its headers are assumed valid.
    """
    if "file_path" not in lines.columns:
        yield lines.withColumn("other_header", F.lit(False))
        return
    first_block_lines = lines.filter("in_first_block").withColumn(
        "position", F.monotonically_increasing_id()
    )
    header_flags = first_block_lines.groupBy("file_path").agg(
        (~F.min_by("is_header", "position")).alias("other_header")
    )
    with measured_in_cache(header_flags) as sized_flags:
        yield lookup_join(
            lines, sized_flags, ["file_path"], spread_by=["line_text"]
        ).drop("file_path", "in_first_block")


def deduplicate_stream(feed: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ``id_col``, however late duplicates arrive; a watermark would drop late messages.

    The state store keeps only the IDs. Streaming deduplication has no map-side step, so a heavily duplicated
    message would overload one task. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_col].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([id_col])


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, since Spark streams only directories and globs."""
    parent_dir, name = posixpath.split(path)
    return (
        posixpath.join(parent_dir, f"{{{name}}}")
        if storage.is_file(spark, path)
        else path
    )
