"""Readers for review exports, message topics, result directories and word lists."""
