"""Spark ML models trained on the pipeline's output tables."""
