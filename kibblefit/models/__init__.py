"""Regression and classification models, fitted by Spark jobs and applied as column expressions or MLlib transforms."""
