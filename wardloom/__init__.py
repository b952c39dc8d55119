"""Wardloom turns raw hospital and intensive-care records into analysis-ready tables on Spark."""

__version__ = "0.1.0"
