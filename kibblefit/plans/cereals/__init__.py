"""Queries over the cereals, submitted recipes and logged rating estimates.

Models are trained on the complete rows of the cereals table, where the rating and all model features are finite.
The complete, rated submissions form the holdout set.
"""
