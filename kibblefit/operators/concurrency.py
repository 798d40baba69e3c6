"""Concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from kibblefit.sources import storage

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run all ``jobs`` concurrently, so that short jobs use cores left idle between the stages of long ones."""
    # Set the checkpoint directory up front so the threads do not race to set their own.
    storage.ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
