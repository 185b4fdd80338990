"""Millrace ingests wiki change events into a Parquet data lake and maintains metrics over them."""

__version__ = "0.1.0"
