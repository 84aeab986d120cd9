"""Decode, tokenize and score raw review messages. Every step supports batch and streaming input."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, polarity, text
from shelfpulse.functions.payloads import decode_payload
from shelfpulse.functions.polarity import Lexicon

REJECTION_REASONS = (
    NO_PAYLOAD := "no_payload",
    BAD_JSON := "bad_json",
    NO_REVIEW := "no_review",
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode payloads into ``book`` and ``review``, with a rejection ``reason`` if there is no review."""
    fields = arrays.evaluate_once(decode_payload(F.col("payload"))).alias("fields")
    reason = f"""CASE
        WHEN zeroifnull(octet_length(payload)) = 0 THEN '{NO_PAYLOAD}'
        WHEN fields.unreadable IS NOT NULL THEN '{BAD_JSON}'
        WHEN fields.review IS NULL THEN '{NO_REVIEW}'
    END AS reason"""
    return messages.select("*", fields).selectExpr(
        "* EXCEPT (fields)", "fields.book", "fields.review", reason
    )


def explode_words(
    reviews: DataFrame,
    stop_words: Collection[str],
    *keep_columns: Column | str,
    distinct: bool = False,
) -> DataFrame:
    """Explode each ``review`` into one row per ``word``, retaining ``keep_columns``.

    If ``distinct`` is set, words are deduplicated within each review.
    """
    raw_tokens = (
        F.array_distinct(text.pieces("review")) if distinct else text.pieces("review")
    )
    exploded = (
        reviews.select(*keep_columns, "review")
        .withColumn("word", F.explode(raw_tokens))
        .drop("review")
    )
    return exploded.where(text.is_word("word", stop_words))


def score_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the scorable reviews with their opinion word count (``hits``) and ``sentiment``."""
    polarities = F.col("_values")
    return (
        reviews.where(text.is_scorable("review"))
        .withColumn(
            "_values",
            arrays.evaluate_once(
                polarity.token_polarities(text.tokens("review"), lexicon)
            ),
        )
        .withColumns(
            {
                "hits": F.size(polarities),
                "sentiment": polarity.mean_polarity(polarities),
            }
        )
        .drop("_values")
    )


def score_reviews_with_modifiers(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like :func:`score_reviews`, but a negator or intensifier scales the opinion word after it.

    ``modified`` counts the opinion words that were scaled.
    """
    hits = F.col("_hits")
    score_columns = {
        "hits": F.size(hits),
        "modified": F.size(F.array_compact(hits.factor)),
        "sentiment": polarity.mean_polarity(F.transform(hits, polarity.modified_value)),
    }
    return (
        reviews.where(text.is_scorable("review"))
        .withColumn("_tokens", text.tokens("review"))
        .withColumn(
            "_hits",
            arrays.evaluate_once(polarity.lexicon_matches(F.col("_tokens"), lexicon)),
        )
        .withColumns(score_columns)
        .drop("_tokens", "_hits")
    )
