"""Shared storage utilities for any file system that Spark is configured to use.

Nothing in this module deletes or overwrites data. Atomic writes go to a hidden staging path that is
then renamed, which requires the same atomic rename support as Spark's streaming checkpoints.
"""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``; also readies ``checkpoint()``.

    Only a single-machine session may go without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kibblefit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/kibblefit/{purpose}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` to create a file or directory at a hidden staging path, then rename it to a new ``path``."""
    staging_path = posixpath.join(
        posixpath.dirname(path), f"_staging-{uuid.uuid4().hex}"
    )
    write(staging_path)
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def publish_table(rows: DataFrame, path: str) -> None:
    """Write a new Parquet table atomically."""
    write_atomically(rows.sparkSession, path, rows.write.parquet)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    write_atomically(spark, path, write)


def write_json_atomically(spark: SparkSession, path: str, document: Any) -> None:
    write_text_atomically(spark, path, json.dumps(document))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_or_create_json(spark: SparkSession, path: str, make: Callable[[], Any]) -> Any:
    """Read the JSON document at ``path``, first creating it from ``make()`` if it does not exist."""
    if not exists(spark, path):
        write_json_atomically(spark, path, make())
    return read_json(spark, path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark has no file system API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
