"""Tokenization of review text.

Trends count *words*, which keep their punctuation. Scoring looks up *tokens*, which contain only
letters. Both split on ASCII whitespace, so a non-breaking space is not a delimiter.

The functions take column names. Word lists are passed to Spark as SQL text in a single call, whereas
``Column.isin`` would make several Py4J calls per entry.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORD_LENGTH = 2
MIN_SCORED_LENGTH = 4


def pieces(review_col: str) -> Column:
    """Lowercase a review and split it on whitespace, preserving order and applying no filters."""
    return F.expr(_split_whitespace_sql(review_col))


def is_listed(word: str, word_list: Collection[str]) -> Column:
    """Check whether a word is in ``word_list``, using a hash lookup."""
    return F.expr(_is_listed_sql(word, word_list))


def is_word(word_col: str, stop_words: Collection[str]) -> Column:
    """Check whether a value meets ``MIN_WORD_LENGTH`` and is not a stop word. Null input yields null."""
    return F.expr(_is_word_sql(word_col, stop_words))


def words(review_col: str, stop_words: Collection[str]) -> Column:
    """Return a review's words in order, excluding stop words and those shorter than ``MIN_WORD_LENGTH``."""
    return F.expr(
        f"filter({_split_whitespace_sql(review_col)}, piece -> {_is_word_sql('piece', stop_words)})"
    )


def tokens(review_col: str) -> Column:
    """Return a review's tokens in order. Stripped characters do not act as delimiters."""
    return F.expr(f"array_remove({_tokenize_sql(review_col)}, '')")


def tokenize_texts(texts_col: str) -> Column:
    """Return the :func:`tokens` of each text in an array column."""
    return F.expr(
        f"transform({texts_col}, part -> array_remove({_tokenize_sql('part')}, ''))"
    )


def is_content_token(token_col: str, stop_words: Collection[str]) -> Column:
    """Like :func:`is_word`, but strip apostrophes from the stop words so that they match tokens."""
    return F.expr(_is_content_token_sql(token_col, stop_words))


def content_tokens(review_col: str, stop_words: Collection[str]) -> Column:
    """Return a review's tokens in order, excluding stop words and those shorter than ``MIN_WORD_LENGTH``."""
    return F.expr(
        f"filter({_tokenize_sql(review_col)}, token -> {_is_content_token_sql('token', stop_words)})"
    )


def is_scorable(review_col: str) -> Column:
    """Check whether the untrimmed review is long enough for sentiment scoring."""
    return F.length(review_col) >= MIN_SCORED_LENGTH


def strip_punctuation(word: str) -> Column:
    """Strip leading and trailing characters outside a-z, which may leave an empty string."""
    return F.regexp_extract(word, r"(?s)[a-z](?:.*[a-z])?", 0)


def title_key(title_col: str) -> Column:
    """Normalize a title's case and whitespace for use as a matching key."""
    return F.trim(F.regexp_replace(F.lower(title_col), r"\s+", " "))


def _split_whitespace_sql(review_col: str) -> str:
    return rf"split(lower({review_col}), r'\s+')"


def _tokenize_sql(review_col: str) -> str:
    return rf"split(regexp_replace(lower({review_col}), r'[^a-z\s]+', ''), r'\s+')"


def _is_word_sql(word_col: str, stop_words: Collection[str]) -> str:
    return f"length({word_col}) >= {MIN_WORD_LENGTH} AND NOT ({_is_listed_sql(word_col, stop_words)})"


def _is_content_token_sql(token_col: str, stop_words: Collection[str]) -> str:
    return _is_word_sql(token_col, {word.replace("'", "") for word in stop_words})


def _is_listed_sql(word: str, word_list: Collection[str]) -> str:
    return (
        f"{word} IN ({', '.join(map(_sql_literal, sorted(word_list)))})"
        if word_list
        else "false"
    )


def _sql_literal(word: str) -> str:
    """Format a word as a SQL literal, hex-encoding non-alphanumeric words to avoid escaping."""
    return f"'{word}'" if word.isalnum() else f"string(x'{word.encode().hex()}')"
