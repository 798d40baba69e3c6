"""The five batch jobs, each of which reads CSV input and writes tables and a report.

Each module exposes ``run(spark, source, output=None)``. ``source`` is a CSV file, directory or glob, or a
``.parquet`` table of raw lines; ``output`` is a new directory, by default under the shared directory.
"""
