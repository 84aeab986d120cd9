"""Operators that prepare a corpus of documents for training a language model.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for usage.
"""
