"""Queries over the raw CSV files: loading, validation and the five end-to-end batch jobs."""
