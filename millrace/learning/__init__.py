"""Spark ML models trained on lake data."""
