"""Replace PII with keyed surrogate values, using only built-in DataFrame functions."""

from shelfpulse.llm.pii.rewriting import replace_pii

__all__ = ["replace_pii"]
