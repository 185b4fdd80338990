"""End-to-end jobs that run on a directory of input tables.

Every public function in these modules takes a SparkSession and that directory, and returns a
DataFrame. Jobs that write output use a new directory under `spark.checkpoint.dir` unless one is
provided. `sql/` has equivalent DuckDB queries for many of the jobs, as a cross-check.
"""
