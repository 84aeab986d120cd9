"""Batch backfills of time-partitioned tables from a topic's retained messages.

A backfill overwrites only the partitions in its time range. Partitions whose messages have expired
from the topic are left unchanged.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.polarity import Lexicon
from shelfpulse.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    TREND_WINDOWS,
    timestamp_ntz_literal,
    floor_time,
)
from shelfpulse.operators import sentiment, sketches, trends
from shelfpulse.operators.messages import decode_messages, score_reviews
from shelfpulse.storage.parquet import read_or_empty, overwrite_partitions

WORD_TRENDS_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, word string, word_count bigint,
    window_hour timestamp_ntz
"""
SENTIMENT_ROLLUP_SCHEMA = """
    grain string, period_start timestamp_ntz, book string, reviews bigint, sum_sentiment double,
    avg_sentiment double, day date
"""
VOCABULARY_SKETCHES_SCHEMA = (
    "minute timestamp_ntz, occurrences bigint, sketch binary, day date"
)


@dataclass(frozen=True)
class TimeRange:
    """A half-open UTC time range ``[start, end)``. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def in_whole(self, period: timedelta) -> "TimeRange":
        """Return the range expanded to align with ``period`` boundaries."""
        return TimeRange(
            self.start and self.start - (self.start - EPOCH) % period,
            self.end and self.end + (EPOCH - self.end) % period,
        )

    def holds(self, time_col: str, overhang: timedelta = timedelta()) -> Column:
        """Check whether ``time_col`` is in the range, with the end extended by ``overhang``."""
        in_range = F.lit(True)
        if self.start:
            in_range &= F.col(time_col) >= timestamp_ntz_literal(self.start)
        if self.end:
            in_range &= F.col(time_col) < timestamp_ntz_literal(self.end + overhang)
        return in_range


ALL_TIME = TimeRange()


def rebuild_word_trends(
    messages: DataFrame,
    stop_words: Collection[str],
    path: str,
    time_range: TimeRange = ALL_TIME,
) -> None:
    """Recompute word counts for windows starting in ``time_range``, including late data and deduplicating retries."""
    time_range = time_range.in_whole(HOUR)
    # Read past the end of the range because its last windows extend into the next hour.
    messages_in_range = messages.where(
        time_range.holds("sent_at", overhang=TREND_WINDOWS.length)
    )
    reviews = decode_messages(messages_in_range.select("payload", "sent_at").distinct())
    counts = trends.window_counts(trends.minute_counts(reviews, stop_words))
    counts = counts.where(time_range.holds("window_start"))
    overwrite_partitions(
        counts.withColumn("window_hour", floor_time("window_start", HOUR)),
        path,
        "window_hour",
    )


def read_word_trends(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`rebuild_word_trends`."""
    table = read_or_empty(spark, path, WORD_TRENDS_SCHEMA)
    return table.select("window_hour", *table.drop("window_hour").columns)


def rebuild_sentiment_rollup(
    messages: DataFrame, lexicon: Lexicon, path: str, time_range: TimeRange = ALL_TIME
) -> None:
    """Recompute each book's sentiment by minute, hour and day for the days in ``time_range``."""
    reviews = decode_messages(messages.where(time_range.in_whole(DAY).holds("sent_at")))
    rollup = sentiment.rollup(score_reviews(reviews, lexicon))
    overwrite_partitions(
        rollup.withColumn("day", F.col("period_start").cast("date")), path, "day"
    )


def read_sentiment_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`rebuild_sentiment_rollup`."""
    return read_or_empty(spark, path, SENTIMENT_ROLLUP_SCHEMA)


def rebuild_vocabulary_sketches(
    messages: DataFrame,
    stop_words: Collection[str],
    path: str,
    time_range: TimeRange = ALL_TIME,
) -> None:
    """Recompute the per-minute vocabulary sketches for the days in ``time_range``."""
    reviews = decode_messages(messages.where(time_range.in_whole(DAY).holds("sent_at")))
    minute_sketches = sketches.minute_vocabularies(reviews, stop_words)
    overwrite_partitions(
        minute_sketches.withColumn("day", F.col("minute").cast("date")), path, "day"
    )


def read_vocabulary_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`rebuild_vocabulary_sketches`."""
    return read_or_empty(spark, path, VOCABULARY_SKETCHES_SCHEMA)
