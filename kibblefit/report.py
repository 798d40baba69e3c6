"""Human-readable job reports, logged during the run and saved alongside the job's output tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kibblefit.sources import storage

_LOG = logging.getLogger("kibblefit")
_PREVIEW_CELL_WIDTH = 60


class Report:
    """Context manager that collects report sections and writes ``<folder>/report.txt`` on exit, even on failure.

    ``folder`` is the job's output directory and must be new or empty to avoid overwriting earlier
    results. It defaults to a new directory in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, job_name: str, folder: str | None = None):
        if folder and storage.list_dir(spark, folder):
            raise FileExistsError(f"the output folder is not empty: {folder}")
        self.folder = folder or storage.new_scratch_path(spark, job_name)
        self._spark = spark
        self._sections: list[str] = []
        self._lap_start = time.monotonic()
        self.note(f"{job_name}: writing to {self.folder}")

    def __enter__(self) -> Report:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self._sections.append(f"Failed: {exc_value}")
        storage.write_text_atomically(
            self._spark, f"{self.folder}/report.txt", "\n\n".join(self._sections) + "\n"
        )

    def note(self, text: str) -> None:
        _LOG.info("%s", text)
        self._sections.append(text)

    def lap(self, step: str) -> None:
        """Log the completion of ``step`` with the time elapsed since the previous step."""
        now = time.monotonic()
        self.note(f"{step} in {now - self._lap_start:.1f} s.")
        self._lap_start = now

    def figures(self, title: str, **metrics: object) -> None:
        self.note(
            f"{title}: "
            + ", ".join(f"{name}={value}" for name, value in metrics.items())
        )

    def table(
        self, title: str, columns: Sequence[str], rows: Iterable[Sequence]
    ) -> None:
        pandas_df = pd.DataFrame(
            [tuple(row) for row in rows], columns=list(columns), dtype=object
        )
        body = (
            pandas_df.to_string(index=False, max_colwidth=_PREVIEW_CELL_WIDTH)
            if len(pandas_df)
            else "(no rows)"
        )
        self.note(f"{title}:\n{body}")

    def preview(self, title: str, df: DataFrame, n_rows: int) -> None:
        """Log the schema of ``df`` and its first ``n_rows`` rows, without sorting."""
        self.note(f"{title}, schema:\n{df.schema.treeString().rstrip()}")
        self.table(f"{title}, first {n_rows} rows", df.columns, df.take(n_rows))
