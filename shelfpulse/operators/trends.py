"""Windowed word counts and the rankings derived from them.

Counts are pre-aggregated per minute, so only those totals are replicated across overlapping windows
instead of every word occurrence.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions import arrays, text
from shelfpulse.functions.numbers import exact_product
from shelfpulse.functions.times import (
    EPOCH,
    MINUTE,
    TREND_WINDOWS,
    timestamp_ntz_literal,
    floor_time,
)
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.messages import explode_words
from shelfpulse.operators.ranking import top, top_per_group
from shelfpulse.storage.scratch import materialize

SHORT_LIST_SIZE = 10
LONG_LIST_SIZE = 100
RECENT_SPAN = 5 * MINUTE


def sent_minute() -> Column:
    """Truncate ``sent_at`` to the minute, aliased as ``minute``."""
    return floor_time("sent_at", MINUTE).alias("minute")


def most_frequent_first() -> list[Column]:
    """Return the sort order for word rankings: count descending, then word ascending."""
    return [F.desc("word_count"), F.col("word")]


def minute_counts(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute ``word_count`` per ``minute`` and ``word``."""
    words = explode_words(reviews, stop_words, sent_minute())
    return words.groupBy("minute", "word").agg(F.count("*").alias("word_count"))


def window_counts(counts_by_minute: DataFrame) -> DataFrame:
    """Aggregate per-minute word counts into sliding windows."""
    window_end = (F.col("window_start") + F.lit(TREND_WINDOWS.length)).alias(
        "window_end"
    )
    return (
        counts_by_minute.select(TREND_WINDOWS.starts("minute"), "word", "word_count")
        .groupBy("window_start", "word")
        .agg(F.sum("word_count").alias("word_count"))
        .select("window_start", window_end, "word", "word_count")
    )


def top_words_per_window(counts: DataFrame, size: int = SHORT_LIST_SIZE) -> DataFrame:
    """Return each window's most frequent words, with their ``share`` of its total word count."""
    window_totals = counts.groupBy("window_start").agg(
        F.sum("word_count").alias("total")
    )
    top_words = top_per_group(counts, ["window_start"], size, most_frequent_first())
    share = F.col("word_count") / F.col("total")
    return top_words.join(window_totals, "window_start").select(
        "window_start", "place", "word", "word_count", share.alias("share")
    )


def top_word_streaks(counts: DataFrame, size: int = SHORT_LIST_SIZE) -> DataFrame:
    """Find streaks of consecutive windows in which a word ranked in the top ``size``."""
    top_words = top_per_group(counts, ["window_start"], size, most_frequent_first())
    # Gaps and islands: with at most one row per word and minute, time minus row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("word").orderBy("window_start"))
    return (
        top_words.withColumn(
            "streak", F.col("window_start") - row_number * F.lit(MINUTE)
        )
        .groupBy("word", "streak")
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            F.count("*").alias("windows"),
            F.min("place").alias("best_place"),
            F.max("word_count").alias("peak_count"),
        )
        .drop("streak")
    )


def filter_recent_windows(df: DataFrame, span: timedelta = RECENT_SPAN) -> DataFrame:
    """Keep rows whose window starts less than ``span`` before the latest window start."""
    latest_start = df.agg(F.max("window_start")).scalar()
    return df.where(F.col("window_start") > latest_start - F.lit(span))


def recent_peaks(
    counts: DataFrame, size: int = LONG_LIST_SIZE, span: timedelta = RECENT_SPAN
) -> DataFrame:
    """Return the top words by peak count across recent windows, with the latest window reaching each peak."""
    peaks = (
        filter_recent_windows(counts, span)
        .groupBy("word")
        .agg(F.max(F.struct("word_count", "window_start")).alias("peak"))
    )
    return top(peaks.select("word", "peak.*"), size, most_frequent_first())


def rising_words(
    counts_by_minute: DataFrame, min_count: int = 5, min_lift: int = 3
) -> DataFrame:
    """Find words whose share of a window is at least ``min_lift`` times their share of the preceding window.

    Add-one smoothing is applied to the previous count so that new words have a finite ``lift``.
    """
    counts_by_minute = materialize(counts_by_minute)
    window_length = TREND_WINDOWS.length
    # A double-length window covers both the current and the preceding window, which avoids a self-join.
    doubled_windows = replace(TREND_WINDOWS, length=2 * window_length)

    def sum_adjacent_windows(
        df: DataFrame, keys: list[str], current_col: str, previous_col: str
    ) -> DataFrame:
        is_current = F.col("minute") >= F.col("window_start")
        return (
            df.select(
                "*", doubled_windows.starts(F.col("minute") + F.lit(window_length))
            )
            .groupBy("window_start", *keys)
            .agg(
                F.sum(F.when(is_current, F.col("word_count")).otherwise(0)).alias(
                    current_col
                ),
                F.sum(F.when(is_current, 0).otherwise(F.col("word_count"))).alias(
                    previous_col
                ),
            )
        )

    minute_totals = counts_by_minute.groupBy("minute").agg(
        F.sum("word_count").alias("word_count")
    )
    window_totals = sum_adjacent_windows(
        minute_totals, [], "total", "previous_total"
    ).where("previous_total > 0")
    word_counts = sum_adjacent_windows(
        counts_by_minute, ["word"], "word_count", "previous_count"
    )
    lift_numerator = exact_product(F.col("word_count"), F.col("previous_total"))
    lift_denominator = exact_product(F.col("previous_count") + 1, F.col("total"))
    return (
        LookupTable(window_totals, ["window_start"])
        .join(word_counts.where(F.col("word_count") >= min_count), spread_by="word")
        .where(lift_numerator >= lift_denominator * min_lift)
        .select(
            *word_counts.columns,
            (lift_numerator.cast("double") / lift_denominator.cast("double")).alias(
                "lift"
            )
        )
    )


def trending_phrases(
    reviews: DataFrame, stop_words: Collection[str], size: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return each window's most frequent bigrams (pairs of words separated only by whitespace)."""
    bigram_counts = (
        reviews.select(
            sent_minute(), arrays.evaluate_once(text.pieces("review")).alias("pieces")
        )
        .select("*", arrays.posexplode_outer_as("pieces", "first"))
        .withColumn("second", arrays.element_at_offset("pieces", 1))
        .where(text.is_word("first", stop_words) & text.is_word("second", stop_words))
        .groupBy("minute", F.concat_ws(" ", "first", "second").alias("word"))
        .agg(F.count("*").alias("word_count"))
    )
    top_bigrams = top_per_group(
        window_counts(bigram_counts), ["window_start"], size, most_frequent_first()
    )
    return top_bigrams.select(
        "window_start",
        "place",
        F.col("word").alias("phrase"),
        F.col("word_count").alias("phrase_count"),
    )


def monthly_top_words(
    export_df: DataFrame, stop_words: Collection[str], size: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the most frequent words per review month, with their rank in the previous month.

    Dates before 1970 are sentinel values for an unknown date and are excluded.
    """
    dated_reviews = export_df.where(
        F.col("reviewed_at") >= timestamp_ntz_literal(EPOCH)
    )
    month_start = F.trunc(F.col("reviewed_at").cast("date"), "month").alias(
        "month_start"
    )
    counts = (
        explode_words(
            dated_reviews.withColumnRenamed("review_text", "review"),
            stop_words,
            month_start,
        )
        .groupBy("month_start", "word")
        .agg(F.count("*").alias("word_count"))
    )
    previous_row = F.lag(F.struct("month_start", "place")).over(
        Window.partitionBy("word").orderBy("month_start")
    )
    previous_rank = F.when(
        previous_row.month_start == F.add_months("month_start", -1), previous_row.place
    )
    return top_per_group(counts, ["month_start"], size, most_frequent_first()).select(
        "month_start",
        "place",
        "word",
        "word_count",
        previous_rank.alias("previous_place"),
    )


def forecast_counts(
    reviews: DataFrame,
    stop_words: Collection[str],
    now: datetime,
    history_minutes: int = 10,
    min_occurrences: int = 5,
) -> DataFrame:
    """Forecast each word's count for the minute of ``now`` by linear regression over the last complete minutes.

    The minute index is centred on zero. Minutes in which a word is absent contribute nothing to either
    least-squares sum, so they do not need to be zero-filled.
    """
    current_minute = timestamp_ntz_literal(now.replace(second=0, microsecond=0))
    history_start = current_minute - F.lit(history_minutes * MINUTE)
    history = reviews.where(
        (F.col("sent_at") >= history_start) & (F.col("sent_at") < current_minute)
    )
    minute_index = (
        (F.col("minute") - history_start).cast("bigint") / MINUTE.seconds
    ).cast("bigint")
    doubled_centred_index = 2 * minute_index - (history_minutes - 1)
    regression_sums = (
        minute_counts(history, stop_words)
        .groupBy("word")
        .agg(
            F.sum("word_count").alias("occurrences"),
            F.sum(doubled_centred_index * F.col("word_count")).alias("moment"),
        )
    )
    n = history_minutes
    occurrences = F.col("occurrences")
    moment = F.col("moment")
    slope = 6 * moment / (n * (n * n - 1))
    forecast = ((n - 1) * occurrences + 3 * moment) / (n * (n - 1))
    return regression_sums.where(occurrences >= min_occurrences).select(
        "word",
        "occurrences",
        slope.alias("slope"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )
