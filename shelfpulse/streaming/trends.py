"""Streaming jobs that compute word counts.

The watermark is set after tokenization, so messages that yield no words do not advance it.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse import schemas
from shelfpulse.functions.times import TREND_WINDOWS
from shelfpulse.operators.messages import decode_messages, explode_words
from shelfpulse.operators.sketches import distinct_sketch
from shelfpulse.operators.trends import sent_minute
from shelfpulse.storage.change_log import read_changes, read_merged, read_latest_values
from shelfpulse.storage.parquet import read_or_empty
from shelfpulse.streaming.runner import (
    EVENT_TIME,
    Deployment,
    event_time,
    start_parquet_append,
    start_change_log,
    start_batch_summaries,
    with_ntz_window,
    with_watermark,
)

WORD_COUNTS_SCHEMA = f"window {schemas.WINDOW}, word string, count bigint"
MINUTE_SKETCHES_SCHEMA = (
    "minute timestamp_ntz, occurrences bigint, words binary, books binary"
)


def windowed_word_counts(
    messages: DataFrame, stop_words: Collection[str], watermark: timedelta | None
) -> DataFrame:
    """Compute the running ``count`` per sliding ``window`` and ``word``."""
    words_df = explode_words(decode_messages(messages), stop_words, event_time())
    return (
        with_watermark(words_df, watermark)
        .groupBy(TREND_WINDOWS.of(EVENT_TIME), "word")
        .count()
    )


def start_word_trends(
    messages: DataFrame,
    stop_words: Collection[str],
    deployment: Deployment,
    watermark: timedelta | None = TREND_WINDOWS.watermark,
) -> StreamingQuery:
    """Start the trend job, which writes the updated counts per window and word after each micro-batch."""
    return start_change_log(
        windowed_word_counts(messages, stop_words, watermark), deployment
    )


def read_word_trends(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest count per window and word from the trend job's output."""
    return read_latest_values(
        spark, output, WORD_COUNTS_SCHEMA, ["word"]
    ).withColumnRenamed("count", "word_count")


def read_word_revisions(spark: SparkSession, output: str) -> DataFrame:
    """Read the trend job's full change log, with the ``generation`` and ``batch_id`` that wrote each count."""
    return _flatten_window_counts(read_changes(spark, output, WORD_COUNTS_SCHEMA))


def start_closed_windows(
    messages: DataFrame,
    stop_words: Collection[str],
    deployment: Deployment,
    watermark: timedelta = TREND_WINDOWS.watermark,
) -> StreamingQuery:
    """Write each window's counts once, when the watermark passes its end."""
    counts_df = windowed_word_counts(messages, stop_words, watermark)
    return start_parquet_append(with_ntz_window(counts_df), deployment)


def read_closed_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_closed_windows`."""
    return _flatten_window_counts(read_or_empty(spark, output, WORD_COUNTS_SCHEMA))


def _flatten_window_counts(counts_df: DataFrame) -> DataFrame:
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return (
        counts_df.select(*bounds, "*")
        .drop("window")
        .withColumnRenamed("count", "word_count")
    )


def start_window_cardinalities(
    messages: DataFrame, stop_words: Collection[str], deployment: Deployment
) -> StreamingQuery:
    """Write fixed-size HLL sketches of the distinct words and books for each minute of a micro-batch."""
    sketches = (
        distinct_sketch("word").alias("words"),
        distinct_sketch("book").alias("books"),
    )

    def summarize(batch: DataFrame) -> DataFrame:
        words_df = explode_words(
            decode_messages(batch), stop_words, sent_minute(), "book"
        )
        return words_df.groupBy("minute").agg(
            F.count("*").alias("occurrences"), *sketches
        )

    return start_batch_summaries(
        messages.select("payload", "sent_at"), deployment, summarize
    )


def read_window_cardinalities(spark: SparkSession, output: str) -> DataFrame:
    """Read exact occurrences and approximate distinct word and book counts per window, including late messages."""
    merge_aggs = (
        F.sum("occurrences").alias("occurrences"),
        *(F.hll_union_agg(c).alias(c) for c in ("words", "books")),
    )
    estimates = (
        F.hll_sketch_estimate(c).alias(f"distinct_{c}") for c in ("words", "books")
    )
    return (
        read_merged(spark, output, MINUTE_SKETCHES_SCHEMA, ["minute"], *merge_aggs)
        .select("*", TREND_WINDOWS.starts("minute"))
        .groupBy("window_start")
        .agg(*merge_aggs)
        .select("window_start", "occurrences", *estimates)
    )
