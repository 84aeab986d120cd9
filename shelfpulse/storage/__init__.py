"""Utilities for storing results as Parquet on the cluster's shared file system."""
