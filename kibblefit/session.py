"""SparkSession setup and the size thresholds that operators read from the session config."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.kibblefit.hotKeyRows"
SORT_RANGE_ROWS = "spark.kibblefit.sortRangeRows"
BROADCAST_BYTES = "spark.kibblefit.broadcastBytes"
AUTO_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete the checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("kibblefit").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted into buckets of roughly that size."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def get_sort_range_rows(spark: SparkSession) -> int:
    """Return the target number of distinct values ranked per task. Larger inputs are range-partitioned."""
    return int(spark.conf.get(SORT_RANGE_ROWS, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes, or -1 if broadcast joins are disabled.

    Spark's own threshold is lower because it applies to size estimates, which can be very inaccurate.
    """
    return (
        -1
        if spark.conf.get(AUTO_BROADCAST).strip().startswith("-")
        else get_max_collect_bytes(spark)
    )


def get_max_collect_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table or model that may be collected to the driver and broadcast."""
    limit = spark.conf.get(BROADCAST_BYTES, "32m")
    size_match = re.fullmatch(r"(\d+)([kmg]?)b?", limit.strip().lower())
    if size_match is None:
        raise ValueError(f"{BROADCAST_BYTES} must be a size such as 32m, not {limit!r}")
    return int(size_match[1]) * 1024 ** "bkmg".index(size_match[2] or "b")
