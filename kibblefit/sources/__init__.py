"""Readers for tables and CSV inputs, and writers for shared storage."""
