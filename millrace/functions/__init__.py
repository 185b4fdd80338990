"""Spark SQL expression builders. Each helper takes and returns SQL strings."""
