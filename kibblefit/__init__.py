"""Data profiling, feature engineering and model training on Spark for the dog register and cereal rating datasets."""

__version__ = "0.1.0"
