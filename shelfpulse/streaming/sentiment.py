"""Streaming jobs that compute mean sentiment.

The watermark is set after scoring, so messages without a scored review do not advance it.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse import schemas
from shelfpulse.functions.polarity import Lexicon
from shelfpulse.functions.times import MINUTE, SENTIMENT_WINDOWS
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.messages import (
    decode_messages,
    score_reviews,
    score_reviews_with_modifiers,
)
from shelfpulse.operators.sentiment import (
    merge_score_aggregates,
    mean_from_aggregates,
    score_aggregates,
)
from shelfpulse.operators.trends import sent_minute
from shelfpulse.storage.change_log import read_merged, read_latest_values
from shelfpulse.streaming.runner import (
    EVENT_TIME,
    Deployment,
    event_time,
    start_change_log,
    start_batch_summaries,
    with_watermark,
)

UNKNOWN_CATEGORY = "unknown"
SESSION_GAP = 3 * MINUTE

BOOK_MEANS_SCHEMA = (
    f"window {schemas.WINDOW}, book string, reviews bigint, avg_sentiment double"
)
CATEGORY_MINUTES_SCHEMA = (
    "minute timestamp_ntz, category string, reviews bigint, sum_sentiment double"
)
ACTIVE_MINUTES_SCHEMA = """
    minute timestamp_ntz, book string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz,
    reviews bigint, sum_sentiment double
"""

Scorer = Callable[[DataFrame], DataFrame]
"""A function that filters to rows with a scorable ``review`` and adds a ``sentiment`` column."""


def lexicon_scorer(lexicon: Lexicon, use_modifiers: bool = False) -> Scorer:
    """Return a scorer that averages lexicon polarities, optionally applying the lexicon's modifiers."""
    return partial(
        score_reviews_with_modifiers if use_modifiers else score_reviews,
        lexicon=lexicon,
    )


def score_stream(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Decode and score the reviews in a message stream, dropping the review text."""
    scored_df = scorer(decode_messages(messages))
    return scored_df.select("message_id", "book", "sent_at", event_time(), "sentiment")


def windowed_means(
    scored_df: DataFrame, key: str, watermark: timedelta | None
) -> DataFrame:
    """Compute the running review count and mean sentiment per sliding ``window`` and ``key``."""
    return (
        with_watermark(scored_df, watermark)
        .groupBy(SENTIMENT_WINDOWS.of(EVENT_TIME), key)
        .agg(F.count("*").alias("reviews"), F.avg("sentiment").alias("avg_sentiment"))
    )


def start_book_sentiment(
    messages: DataFrame,
    scorer: Scorer,
    deployment: Deployment,
    watermark: timedelta | None = SENTIMENT_WINDOWS.watermark,
) -> StreamingQuery:
    """Start the sentiment job, which writes the updated means per window and book after each micro-batch.

    With ``watermark=None`` late reviews are never dropped, and the on-disk state retains a count
    and a sum for every window and book.
    """
    return start_change_log(
        windowed_means(score_stream(messages, scorer), "book", watermark), deployment
    )


def read_book_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest mean per window and book. Reviews with a null book form their own group."""
    return read_latest_values(spark, output, BOOK_MEANS_SCHEMA, ["book"])


def start_category_sentiment(
    messages: DataFrame, scorer: Scorer, categories: DataFrame, deployment: Deployment
) -> StreamingQuery:
    """Aggregate sentiment per category, including late reviews. ``categories`` must have one row per ``book``."""
    enriched_df = LookupTable(categories, ["book"]).join(
        score_stream(messages, scorer), spread_by="message_id", how="left"
    )
    return start_batch_summaries(
        enriched_df.fillna({"category": UNKNOWN_CATEGORY}),
        deployment,
        lambda batch: batch.groupBy(sent_minute(), "category").agg(*score_aggregates()),
    )


def read_category_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Read the current review count and mean sentiment per sliding window and category."""
    return (
        read_merged(
            spark,
            output,
            CATEGORY_MINUTES_SCHEMA,
            ["minute", "category"],
            *merge_score_aggregates(),
        )
        .select("*", SENTIMENT_WINDOWS.starts("minute"))
        .groupBy("window_start", "category")
        .agg(*merge_score_aggregates())
        .select("window_start", "category", "reviews", mean_from_aggregates())
    )


def start_review_activity(
    messages: DataFrame, scorer: Scorer, deployment: Deployment
) -> StreamingQuery:
    """Write the time range, review count and score sum per book and minute, for :func:`read_bursts`.

    Streaming session windows would drop late reviews and emit a session only once it closes, which never
    happens for a bestseller. The per-minute aggregates are sessionized at read time instead.
    """
    return start_batch_summaries(
        score_stream(messages, scorer).dropna(subset="book"),
        deployment,
        lambda batch: batch.groupBy(sent_minute(), "book").agg(
            *_time_range_aggs("sent_at", "sent_at"), *score_aggregates()
        ),
    )


def read_bursts(
    spark: SparkSession, output: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Read each book's review bursts (sessions), including open ones. Inactivity longer than ``gap`` ends a burst."""
    if gap < MINUTE:
        raise ValueError(
            "Activity is kept per minute, so shorter pauses cannot be seen"
        )
    merge_aggs = [
        *_time_range_aggs("first_sent_at", "last_sent_at"),
        *merge_score_aggregates(),
    ]
    per_minute_df = read_merged(
        spark, output, ACTIVE_MINUTES_SCHEMA, ["minute", "book"], *merge_aggs
    )
    # Each book has at most one row per minute here, regardless of its review volume.
    gap_seconds = (F.col("last_sent_at") - F.col("first_sent_at") + F.lit(gap)).cast(
        "decimal(18,6)"
    )
    return (
        per_minute_df.groupBy(
            "book", F.session_window("first_sent_at", F.make_interval(secs=gap_seconds))
        )
        .agg(*merge_aggs)
        .select(
            "book", "first_sent_at", "last_sent_at", "reviews", mean_from_aggregates()
        )
    )


def _time_range_aggs(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("first_sent_at"),
        F.max(end_col).alias("last_sent_at"),
    ]
