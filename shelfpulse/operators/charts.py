"""Transformations that prepare data for the dashboard charts.

Word charts take rows of ``window_start, word, word_count``. Sentiment charts take *points*: rows
of ``book, window_start, avg_sentiment``.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import labels, text
from shelfpulse.functions.numbers import snap_to_zero
from shelfpulse.functions.times import (
    DAY,
    MINUTE,
    timestamp_ntz_literal,
    period_start_micros,
)
from shelfpulse.operators.ranking import top
from shelfpulse.operators.series import (
    MergeableAggregate,
    greatest,
    least,
    aggregate_preceding,
    smooth_exponentially,
    total,
)
from shelfpulse.operators.trends import (
    LONG_LIST_SIZE,
    SHORT_LIST_SIZE,
    most_frequent_first,
    filter_recent_windows,
)
from shelfpulse.storage.scratch import materialize

POINT_COLUMNS = ("book", "window_start", "avg_sentiment")


def _filter_display_words(counts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    return counts.where(text.is_word("word", stop_words))


def top_rows(counts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the 100 rows with the highest counts across all windows, flagging the top 10."""
    order = [
        *most_frequent_first(),
        F.asc_nulls_last("window_start"),
        F.asc_nulls_last("window_end"),
    ]
    filtered = _filter_display_words(counts, stop_words).select(
        "word", "word_count", "window_start", "window_end"
    )
    return top(filtered, LONG_LIST_SIZE, order).withColumn(
        "in_top_10", F.col("place") <= SHORT_LIST_SIZE
    )


def top_recent_rows(
    counts: DataFrame, stop_words: Collection[str], limit: int = LONG_LIST_SIZE
) -> DataFrame:
    """Return the rows with the highest counts in the last few minutes of window time."""
    recent = _filter_display_words(filter_recent_windows(counts), stop_words).select(
        "word", "window_start", "word_count"
    )
    return top(recent, limit, [*most_frequent_first(), "window_start"])


def top_distinct_words(
    counts: DataFrame, stop_words: Collection[str], limit: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the top words by peak count, each with the earliest window that reached the peak."""
    first_peak = F.min_by(
        "window_start", F.struct(F.bitwise_not("word_count"), "window_start")
    )
    peaks = (
        _filter_display_words(counts, stop_words)
        .groupBy("word")
        .agg(F.max("word_count").alias("peak_count"), first_peak.alias("window_start"))
    )
    return top(peaks, limit, [F.desc("peak_count"), "word"])


def _is_latest_window(points: DataFrame) -> Column:
    return F.col("window_start") == points.agg(F.max("window_start")).scalar()


def _label_and_color(score: Column) -> list[Column]:
    return [
        labels.label_text(score).alias("sentiment_label"),
        labels.label_color(score).alias("color"),
    ]


def label_window(points: DataFrame, window_start: datetime) -> DataFrame:
    """Return all points, adding a label and colour to those in the window at ``window_start``."""
    score = F.when(
        F.col("window_start") == timestamp_ntz_literal(window_start),
        F.col("avg_sentiment"),
    )
    return points.withColumn("score", score).select(
        *POINT_COLUMNS, *_label_and_color(F.col("score"))
    )


def latest_window(points: DataFrame) -> DataFrame:
    """Return the points in the latest window, with their label and colour."""
    return points.where(_is_latest_window(points)).select(
        *POINT_COLUMNS, *_label_and_color(F.col("avg_sentiment"))
    )


def latest_per_book(points: DataFrame) -> DataFrame:
    """Return each book's latest point, labelled. ``is_latest`` flags the latest window overall."""
    latest_points = points.groupBy("book").agg(
        F.max("window_start").alias("window_start"),
        F.max_by("avg_sentiment", "window_start").alias("avg_sentiment"),
    )
    score = F.col("avg_sentiment")
    return latest_points.select(
        *POINT_COLUMNS,
        _is_latest_window(points).alias("is_latest"),
        labels.score_text(score).alias("score_text"),
        *_label_and_color(score),
    )


def label_distribution(points: DataFrame) -> DataFrame:
    """Count the books in each window, in total and per label."""
    labelled = points.withColumn("label", labels.label_key(F.col("avg_sentiment")))
    return labelled.groupBy("window_start").agg(
        F.count("*").alias("books"),
        *(
            F.count_if(F.col("label") == label.key).alias(label.key)
            for label in labels.LABELS
        ),
    )


def _aggregate_preceding_by_book(
    df: DataFrame, descending: bool = False, **aggs: MergeableAggregate
) -> DataFrame:
    blocks = [period_start_micros("window_start", DAY)]
    return aggregate_preceding(
        materialize(df), ["book"], "window_start", blocks, descending, **aggs
    )


def build_timeline(points: DataFrame) -> DataFrame:
    """Number each book's points, adding the delta from the previous point and a time gap flag."""
    series = _aggregate_preceding_by_book(
        points.select(*POINT_COLUMNS),
        earlier=total(F.lit(1)),
        previous=greatest(F.struct("window_start", "avg_sentiment")),
    )
    is_after_gap = F.col("window_start") - F.col("previous.window_start") > F.lit(
        MINUTE
    )
    return series.select(
        *POINT_COLUMNS,
        (F.col("earlier") + 1).alias("point_no"),
        (F.col("avg_sentiment") - F.col("previous.avg_sentiment")).alias("delta"),
        F.coalesce(is_after_gap, F.lit(False)).alias("after_gap"),
    )


def label_periods(points: DataFrame) -> DataFrame:
    """Collapse each book's runs of the same label into periods, each ending where the next begins."""
    label = labels.label_text(F.col("avg_sentiment")).alias("sentiment_label")
    series = _aggregate_preceding_by_book(
        points.select("book", "window_start", label),
        descending=True,
        following=least(F.struct("window_start", "sentiment_label")),
    )
    # In descending time order, each label change marks the end of a period.
    is_period_end = F.col("sentiment_label") != F.col("following.sentiment_label")
    with_period_ends = series.select(
        "book",
        "window_start",
        "sentiment_label",
        F.when(is_period_end, F.col("following.window_start")).alias("end"),
    )
    return (
        _aggregate_preceding_by_book(
            with_period_ends, descending=True, later_end=least(F.col("end"))
        )
        .groupBy(
            "book", "sentiment_label", F.coalesce("end", "later_end").alias("valid_to")
        )
        .agg(F.min("window_start").alias("valid_from"), F.count("*").alias("windows"))
        .select("book", "sentiment_label", "valid_from", "valid_to", "windows")
    )


def smoothed(points: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Add an exponentially weighted moving average per book, ignoring time gaps."""
    numbered = _aggregate_preceding_by_book(
        points.select(*POINT_COLUMNS), earlier=total(F.lit(1))
    )
    series = smooth_exponentially(
        materialize(numbered), ["book"], "earlier", "avg_sentiment", alpha
    )
    return series.select(
        *POINT_COLUMNS, snap_to_zero(F.col("smoothed")).alias("smoothed")
    )
