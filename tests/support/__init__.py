"""Shared test helpers: synthetic tables, row comparison and brute-force reference models."""
