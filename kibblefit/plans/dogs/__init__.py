"""Queries over the dog register, new registrations and logged age scores."""
