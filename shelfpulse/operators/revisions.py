"""Resolve the current revision of each record in a result folder.

Each batch appends a new value for every window it updated. The current revision comes from the most
recently modified file. Ties are broken by smallest file path, then by greatest value within the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.times import EPOCH, TREND_WINDOWS, timestamp_ntz_literal
from shelfpulse.operators.lookup import LookupTable
from shelfpulse.operators.ranking import add_row_numbers
from shelfpulse.sources.result_folders import (
    DAMAGED,
    SINKS,
    USABLE,
    ResultFiles,
    file_status,
    newest_first,
)


def revision_sort_key(inverted_value: Column) -> Column:
    """Build a sort key whose minimum identifies the current revision."""
    return F.struct(
        timestamp_ntz_literal(EPOCH) - F.col("modified_at"),
        F.col("file_path"),
        inverted_value,
    )


def trend_rows(raw_df: DataFrame) -> DataFrame:
    """Normalize both trend schemas to a single ``word`` column and flatten the window struct."""
    return raw_df.selectExpr(
        "* EXCEPT (time_window, word, token)",
        "time_window.start AS window_start",
        "time_window.end AS window_end",
        "coalesce(word, token) AS word",
    )


def sentiment_rows(raw_df: DataFrame) -> DataFrame:
    """Extract ``window_start`` and drop rows with a null book, a null window start or a null or NaN mean."""
    flattened = raw_df.selectExpr(
        "* EXCEPT (time_window)", "time_window.start AS window_start"
    )
    return flattened.dropna(subset=["window_start", "book", "avg_sentiment"])


def current_counts(result_files: ResultFiles) -> DataFrame:
    """Return the current count, its ``file_id`` and the number of ``revisions`` per window and word."""
    sort_key = revision_sort_key(F.bitwise_not("word_count"))
    return (
        _valid_trend_rows(result_files)
        .groupBy("word", "window_start")
        .agg(
            F.min_by(F.struct("word_count", "file_id"), sort_key).alias("current"),
            F.count("*").alias("revisions"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.lit(TREND_WINDOWS.length)).alias("window_end"),
            "word",
            "current.*",
            "revisions",
        )
    )


def audit_windows(result_files: ResultFiles) -> DataFrame:
    """Report each trend window's write times and how far its current counts fall below earlier revisions.

    Counts never decrease while a job retains its state, so a positive ``shortfall`` indicates state loss.
    """
    current_count = F.min_by(
        "word_count", revision_sort_key(F.bitwise_not("word_count"))
    )
    word_stats = (
        _valid_trend_rows(result_files)
        .groupBy("word", "window_start")
        .agg(
            F.min("modified_at").alias("first_written"),
            F.max("modified_at").alias("last_written"),
            current_count.alias("current"),
            (F.max("word_count") - current_count).alias("shortfall"),
        )
    )
    return word_stats.groupBy("window_start").agg(
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
        F.count("*").alias("words"),
        F.sum("current").alias("current_total"),
        F.count_if(word_stats.shortfall > 0).alias("fallen_words"),
        F.sum("shortfall").alias("shortfall"),
        F.bool_or(word_stats.shortfall > 0).alias("needs_backfill"),
    )


def _valid_trend_rows(result_files: ResultFiles) -> DataFrame:
    return trend_rows(result_files.usable_rows()).dropna(
        subset=["window_start", "word", "word_count"]
    )


def current_means(result_files: ResultFiles) -> DataFrame:
    """Return the current mean sentiment and its source file per window and book."""
    revision = F.struct("avg_sentiment", "file_id", "file_path", "modified_at")
    return (
        sentiment_rows(result_files.usable_rows())
        .groupBy("book", "window_start")
        .agg(
            F.min_by(revision, revision_sort_key(-F.col("avg_sentiment"))).alias(
                "current"
            )
        )
        .select("window_start", "book", "current.*")
    )


def superseded_files(result_files: ResultFiles) -> DataFrame:
    """Count stored and current rows per usable trend file, and flag files with no current rows as ``removable``."""
    rows_per_file = result_files.rows.groupBy("file_id").agg(
        F.count("*").alias("stored_rows")
    )
    current_keys_per_file = (
        current_counts(result_files)
        .groupBy("file_id")
        .agg(F.count("*").alias("current_keys"))
    )
    return (
        result_files.usable_files()
        .select("file_id")
        .join(rows_per_file, "file_id", "left")
        .join(current_keys_per_file, "file_id", "left")
        .fillna(0)
        .withColumn("removable", F.col("current_keys") == 0)
    )


def file_inventory(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, its ``recency`` rank within its sink and an ``is_read`` flag."""
    files = files.withColumn("status", file_status())
    is_finished = F.col("status").isin(USABLE, DAMAGED)
    numbered_files = add_row_numbers(
        files.where(is_finished), ["sink", *newest_first()], "number"
    )
    sink_offsets = LookupTable(
        numbered_files.groupBy("sink").agg(F.min("number").alias("first_number")),
        ["sink"],
    )
    finished_files = sink_offsets.join(numbered_files, spread_by="file_id").withColumn(
        "recency", F.col("number") - F.col("first_number") + 1
    )
    file_limits = F.create_map(
        *(F.lit(item) for sink in SINKS for item in (sink.name, sink.files_per_refresh))
    )
    is_recent = F.col("recency") <= F.zeroifnull(
        F.try_element_at(file_limits, F.col("sink"))
    )
    return finished_files.unionByName(
        files.where(~is_finished), allowMissingColumns=True
    ).select(
        *files.columns,
        "recency",
        ((F.col("status") == USABLE) & is_recent).alias("is_read")
    )
