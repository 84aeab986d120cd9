"""Serving-layer reports that turn the jobs' output directories into dashboard data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import EPOCH, timestamp_ntz_literal
from shelfpulse.jobs.compaction import CompactedTrends, SentimentTable
from shelfpulse.jobs.dashboards import SentimentDashboard, TrendDashboard
from shelfpulse.operators import charts, revisions
from shelfpulse.sources.result_folders import SENTIMENT, TRENDS
from shelfpulse.sources.tables import Tables
from shelfpulse.storage.scratch import create_scratch_folder


def _load_current_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.current_means(Tables(spark, tables_dir).result_files(SENTIMENT))


def trend_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the trend dashboard's top-10 and top-100 lists from the five latest files and return the top 100."""
    tables = Tables(spark, tables_dir)
    dashboard = TrendDashboard(
        spark, create_scratch_folder(spark, "dashboard"), tables.stop_words().full
    )
    dashboard.refresh(tables.result_files(TRENDS).newest(TRENDS.files_per_refresh))
    return dashboard.top_100()


def sentiment_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the sentiment dashboard from the 50 latest files and return its series with the latest window labelled."""
    dashboard = SentimentDashboard(spark, create_scratch_folder(spark, "dashboard"))
    dashboard.refresh(
        Tables(spark, tables_dir)
        .result_files(SENTIMENT)
        .newest(SENTIMENT.files_per_refresh)
    )
    return dashboard.series()


def discover_sink_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the files in both sinks, showing whether the dashboards read each one or why it is skipped."""
    inventory_df = revisions.file_inventory(
        Tables(spark, tables_dir).read("sink_files")
    )
    return inventory_df.select("file_id", "sink", "status", "recency", "is_read")


def compact_trend_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the trend sink into a single table of current counts and return it."""
    table = CompactedTrends(spark, create_scratch_folder(spark, "compacted"))
    table.rebuild(Tables(spark, tables_dir).result_files(TRENDS))
    return table.read()


def audit_trend_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report when each trend window was written and whether it needs a backfill because its counts decreased."""
    return revisions.audit_windows(Tables(spark, tables_dir).result_files(TRENDS))


def upsert_sentiment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the older and then the newer half of the sentiment files, and return the table of current means."""
    result_files = Tables(spark, tables_dir).result_files(SENTIMENT)
    median_modified_at = (
        result_files.files.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
        or EPOCH
    )
    is_older = F.col("modified_at") <= timestamp_ntz_literal(median_modified_at)
    table = SentimentTable(spark, create_scratch_folder(spark, "sentiment"))
    for batch_filter in (is_older, ~is_older):
        table.merge(replace(result_files, files=result_files.files.where(batch_filter)))
    return table.read()


def superseded_sink_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify trend files that can be removed without changing any current count."""
    return revisions.superseded_files(Tables(spark, tables_dir).result_files(TRENDS))


def top_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten distinct words with the highest current count in any window."""
    tables = Tables(spark, tables_dir)
    counts_df = revisions.current_counts(tables.result_files(TRENDS))
    return charts.top_distinct_words(counts_df, tables.stop_words().full)


def recent_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 current word counts from the last five minutes of window time."""
    tables = Tables(spark, tables_dir)
    counts_df = revisions.current_counts(tables.result_files(TRENDS))
    return charts.top_recent_rows(counts_df, tables.stop_words().full)


def sentiment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each book's time series of current means, with a sequence number and delta per point."""
    return charts.build_timeline(_load_current_means(spark, tables_dir))


def latest_sentiment_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sentiment label from each book's latest window."""
    return charts.latest_per_book(_load_current_means(spark, tables_dir))


def sentiment_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the books with each of the five sentiment labels per window."""
    return charts.label_distribution(_load_current_means(spark, tables_dir))


def sentiment_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each book's label history, with one row per period in which the label was unchanged."""
    return charts.label_periods(_load_current_means(spark, tables_dir))


def smoothed_book_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth each book's sentiment series, giving recent windows the most weight."""
    return charts.smoothed(_load_current_means(spark, tables_dir))
