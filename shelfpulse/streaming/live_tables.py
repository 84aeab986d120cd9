"""Streaming jobs that maintain keyed tables, so readers never see superseded values.

Each batch upserts absolute values rather than increments, so replaying it is idempotent.
"""

from collections.abc import Callable, Collection, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions import text
from shelfpulse.functions.times import (
    SENTIMENT_WINDOWS,
    TREND_WINDOWS,
    period_start_micros,
    timestamp_to_ntz,
)
from shelfpulse.operators import charts, trends
from shelfpulse.operators.messages import decode_messages
from shelfpulse.storage.versioned import KeyedTable, SnapshotTable
from shelfpulse.streaming.runner import Deployment, start_foreach_batch
from shelfpulse.streaming.sentiment import Scorer, score_stream, windowed_means
from shelfpulse.streaming.trends import windowed_word_counts

# The last two time buckets always cover the recent windows, regardless of history length.
WINDOW_BUCKET_DURATION = 6 * trends.RECENT_SPAN
RECENT_BUCKETS = 2

WINDOW_COUNTS_SCHEMA = "window_start timestamp_ntz, word string, word_count bigint"
WINDOW_MEANS_SCHEMA = (
    "window_start timestamp_ntz, book string, reviews bigint, avg_sentiment double"
)
TOP_WORDS_SCHEMA = (
    "place int, word string, word_count bigint, window_start timestamp_ntz"
)
DASHBOARD_SCHEMA = """
    book string, window_start timestamp_ntz, avg_sentiment double, sentiment_label string,
    color string
"""
BOOK_RECORDS_SCHEMA = """
    book string, reviews bigint, avg_sentiment double, last_sent_at timestamp_ntz,
    last_sentiment float
"""
FIRST_OCCURRENCES_SCHEMA = (
    "word string, first_sent_at timestamp_ntz, message_id bigint, book string"
)


def start_top_words(
    messages: DataFrame,
    stop_words: Collection[str],
    deployment: Deployment,
    watermark: timedelta | None = TREND_WINDOWS.watermark,
) -> StreamingQuery:
    """Maintain word counts for all windows and a snapshot of the top 100 words of the last few minutes."""
    counts_df = windowed_word_counts(messages, stop_words, watermark).withColumnRenamed(
        "count", "word_count"
    )
    return _start_serving(
        counts_df,
        "word",
        WINDOW_COUNTS_SCHEMA,
        trends.recent_peaks,
        TOP_WORDS_SCHEMA,
        deployment,
    )


def read_top_words(spark: SparkSession, output: str) -> DataFrame:
    """Read the top words snapshot published by :func:`start_top_words`."""
    return _served(spark, output, TOP_WORDS_SCHEMA).read()


def start_sentiment_board(
    messages: DataFrame,
    scorer: Scorer,
    deployment: Deployment,
    watermark: timedelta | None = SENTIMENT_WINDOWS.watermark,
) -> StreamingQuery:
    """Maintain mean sentiment for all windows and a snapshot of each book's label in the latest window."""
    means_df = windowed_means(
        score_stream(messages, scorer).dropna(subset="book"), "book", watermark
    )
    return _start_serving(
        means_df,
        "book",
        WINDOW_MEANS_SCHEMA,
        charts.latest_window,
        DASHBOARD_SCHEMA,
        deployment,
    )


def read_sentiment_board(spark: SparkSession, output: str) -> DataFrame:
    """Read the dashboard snapshot published by :func:`start_sentiment_board`."""
    return _served(spark, output, DASHBOARD_SCHEMA).read()


def _served(spark: SparkSession, output: str, schema: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/served", schema)


def _start_serving(
    windowed_df: DataFrame,
    key: str,
    schema: str,
    build_view: Callable[[DataFrame], DataFrame],
    view_schema: str,
    deployment: Deployment,
) -> StreamingQuery:
    """Upsert each batch of ``windowed_df``, then refresh the serving table with ``build_view`` over recent windows."""
    spark = windowed_df.sparkSession
    windows_table = KeyedTable(
        spark,
        f"{deployment.output}/windows",
        schema,
        keys=["window_start", key],
        slice_by=period_start_micros("window_start", WINDOW_BUCKET_DURATION),
    )
    serving_table = _served(spark, deployment.output, view_schema)

    def refresh_tables(batch_df: DataFrame, _batch_id: int) -> None:
        windows_table.upsert(batch_df)
        serving_table.replace(
            build_view(windows_table.read(last_slices=RECENT_BUCKETS))
        )

    changes_df = windowed_df.select(
        timestamp_to_ntz("window.start").alias("window_start"), "*"
    ).drop("window")
    return start_foreach_batch(changes_df, deployment, refresh_tables)


def start_book_records(
    messages: DataFrame, scorer: Scorer, deployment: Deployment
) -> StreamingQuery:
    """Maintain each book's all-time review count and mean sentiment, plus its latest review's time and sentiment."""
    latest_review = F.max(F.struct("sent_at", "message_id", "sentiment"))
    book_stats_df = (
        score_stream(messages, scorer)
        .dropna(subset="book")
        .groupBy("book")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("sentiment").alias("avg_sentiment"),
            latest_review.sent_at.alias("last_sent_at"),
            latest_review.sentiment.alias("last_sentiment"),
        )
    )
    table = _hash_bucketed_table(
        messages.sparkSession, deployment.output, BOOK_RECORDS_SCHEMA, "book"
    )
    return start_foreach_batch(
        book_stats_df, deployment, lambda batch_df, _batch_id: table.upsert(batch_df)
    )


def read_book_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_book_records`."""
    return _hash_bucketed_table(spark, output, BOOK_RECORDS_SCHEMA, "book").read()


def start_first_sightings(
    messages: DataFrame, stop_words: Collection[str], deployment: Deployment
) -> StreamingQuery:
    """Track each word's first occurrence by event time, even if that message arrives late."""
    reviews_df = decode_messages(messages).select(
        F.col("sent_at").alias("first_sent_at"),
        "message_id",
        "book",
        text.pieces("review").alias("pieces"),
    )
    words_df = (
        _preaggregate_first_occurrences(reviews_df)
        .where(text.is_word("word", stop_words))
        .select("*", _batch_time())
    )
    occurrence = F.struct(*words_df.drop("word").columns)
    earliest_df = (
        words_df.groupBy("word")
        .agg(F.min(occurrence).alias("first"))
        .select("word", "first.*")
    )
    # Most words in a batch have been seen before, so upsert only first occurrences from the current batch.
    changes_df = earliest_df.where(F.col("batch_time") == _batch_time()).drop(
        "batch_time"
    )
    table = _hash_bucketed_table(
        messages.sparkSession, deployment.output, FIRST_OCCURRENCES_SCHEMA, "word"
    )
    return start_foreach_batch(
        changes_df, deployment, lambda batch_df, _batch_id: table.upsert(batch_df)
    )


def _preaggregate_first_occurrences(reviews_df: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in ``pieces`` with its earliest review, per Arrow batch.

    Spark needs a sort-based aggregation for the minimum of a struct. This cuts its input to a tenth of the rows.
    """

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [("first_sent_at", "ascending"), ("message_id", "ascending")]
            )
            tokens = pa.table(
                {
                    "word": batch["pieces"].flatten(),
                    "row": batch["pieces"].value_parent_indices(),
                }
            )
            for earliest in (
                tokens.group_by("word", use_threads=False)
                .aggregate([("row", "min")])
                .to_batches()
            ):
                yield batch.drop_columns("pieces").take(
                    earliest["row_min"]
                ).append_column("word", earliest["word"])

    return reviews_df.mapInArrow(
        preaggregate,
        "first_sent_at timestamp_ntz, message_id bigint, book string, word string",
    )


def read_first_sightings(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_first_sightings`."""
    return _hash_bucketed_table(spark, output, FIRST_OCCURRENCES_SCHEMA, "word").read()


def _batch_time() -> Column:
    """Return the current micro-batch's planning timestamp, which stays the same on replay."""
    return F.current_timestamp().alias("batch_time")


def _hash_bucketed_table(
    spark: SparkSession, output: str, schema: str, key: str
) -> KeyedTable:
    """Return a table bucketed by key hash, since any key can be updated at any time."""
    return KeyedTable(spark, output, schema, keys=[key])
