"""Loaders for stop words and the sentiment lexicon.

Both are curated lists that do not grow with the review data. They are embedded in the query plan, so
their size is validated on load.
"""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row

from shelfpulse.functions.polarity import Lexicon

MAX_ENTRIES = 200_000
STREAM_STAGE = 1
POLAR = "polar"
MODIFIER_KINDS = ("negator", "intensifier")

# Stop words used by the trend job when no list is provided.
DEFAULT_STREAM_STOP_WORDS = frozenset(
    "the and a an is in it to of for on that this with as was were".split()
)


@dataclass(frozen=True)
class StopWords:
    """A short stop word list that streams apply before counting, and a full list applied at read time."""

    stream: frozenset[str]
    full: frozenset[str]


def default_stop_words() -> StopWords:
    """Return the built-in stream list, and a full list that adds Spark's English stop words."""
    english = StopWordsRemover.loadDefaultStopWords("english")
    return StopWords(
        DEFAULT_STREAM_STOP_WORDS, DEFAULT_STREAM_STOP_WORDS.union(english)
    )


def load_stop_words(table: DataFrame) -> StopWords:
    """Load stop words from a table with ``word`` and ``stage`` columns."""
    entries = _collect_entries(table.select("word", "stage"))
    return StopWords(
        stream=frozenset(word for word, stage in entries if stage == STREAM_STAGE),
        full=frozenset(word for word, _ in entries),
    )


def load_lexicon(table: DataFrame) -> Lexicon:
    """Load a lexicon from a table with ``word``, ``polarity`` and ``kind`` columns."""
    entries = sorted(_collect_entries(table.select("word", "polarity", "kind")))
    return Lexicon(
        polarities={word: value for word, value, kind in entries if kind == POLAR},
        modifiers={
            word: value for word, value, kind in entries if kind in MODIFIER_KINDS
        },
    )


def _collect_entries(table: DataFrame) -> list[Row]:
    entries = table.dropna().take(MAX_ENTRIES + 1)
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"A word list may hold at most {MAX_ENTRIES} entries")
    return entries
