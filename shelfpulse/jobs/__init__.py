"""Batch jobs that publish messages or maintain a stored table."""
