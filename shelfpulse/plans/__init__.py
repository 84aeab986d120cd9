"""Predefined reports over a directory of Parquet tables.

Every public function takes ``(spark, tables_dir)`` and returns a DataFrame. Reports backed by a job
run it to completion in a fresh scratch directory and return its output.
"""
