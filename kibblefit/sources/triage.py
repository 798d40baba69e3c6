"""Read and write tables partitioned into accepted and quarantined rows.

Rows with a ``reason`` go to ``status=quarantined`` and the rest to ``status=accepted``. Both partitions
come from a single write, so they need only one pass over the input and are committed together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kibblefit.sources import storage

REASON_COL = "reason"
_STATUS_COL = "status"
_LINE_TEXT_COL = "line_text"


@dataclass(frozen=True)
class TriageResult:
    accepted: DataFrame
    quarantined: DataFrame


def write_triage(df: DataFrame, path: str) -> TriageResult:
    """Write a new table partitioned by status and read back its accepted and quarantined rows."""
    _with_status(df).write.partitionBy(_STATUS_COL).parquet(path)
    return read_triage(df.sparkSession, path, df.schema.toDDL())


def write_triage_atomically(df: DataFrame, path: str) -> None:
    """Atomically write the rows, partitioned by status, as a new table or a new table partition."""
    storage.write_atomically(
        df.sparkSession, path, _with_status(df).write.partitionBy(_STATUS_COL).parquet
    )


def build_triage_stream_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends a stream to a table partitioned by status, using Spark's exactly-once file sink."""
    return (
        _with_status(stream)
        .writeStream.format("parquet")
        .partitionBy(_STATUS_COL)
        .option("path", path)
    )


def read_triage(spark: SparkSession, path: str, schema: str) -> TriageResult:
    df = spark.read.schema(f"{schema}, {_STATUS_COL} string").parquet(path)
    return TriageResult(
        accepted=df.filter(F.col(_STATUS_COL) == "accepted").drop(
            _STATUS_COL, REASON_COL, _LINE_TEXT_COL
        ),
        quarantined=df.filter(F.col(_STATUS_COL) == "quarantined").drop(_STATUS_COL),
    )


def _with_status(df: DataFrame) -> DataFrame:
    """Add the status partition column, keeping the raw line text only for rejected rows."""
    is_rejected = F.col(REASON_COL).isNotNull()
    if _LINE_TEXT_COL in df.columns:
        df = df.withColumn(_LINE_TEXT_COL, F.when(is_rejected, F.col(_LINE_TEXT_COL)))
    return df.withColumn(
        _STATUS_COL, F.when(is_rejected, "quarantined").otherwise("accepted")
    )
