"""Parquet data lake storage: tables, catalog registration and maintenance."""
