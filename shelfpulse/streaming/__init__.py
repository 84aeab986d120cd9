"""Structured Streaming jobs and readers for their output."""
