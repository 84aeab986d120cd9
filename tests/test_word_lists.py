"""Tests for loading stop words and lexicons."""

import pytest

from shelfpulse.sources import word_lists
from shelfpulse.sources.tables import Tables


def test_default_stream_stop_words_match_sample_tables(spark, small_dir):
    defaults = word_lists.default_stop_words()
    assert defaults.stream == Tables(spark, small_dir).stop_words().stream
    assert defaults.stream < defaults.full


def test_rejects_word_list_exceeding_max_entries(spark, monkeypatch):
    monkeypatch.setattr(word_lists, "MAX_ENTRIES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        word_lists.load_stop_words(
            spark.range(11).selectExpr("string(id) AS word", "1 AS stage")
        )
