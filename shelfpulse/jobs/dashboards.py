"""Refresh the dashboard serving tables from each job's latest results.

A refresh replaces both charts' data atomically, so readers never see inconsistent or partial data.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.times import SECOND, timestamp_to_ntz
from shelfpulse.operators import charts, revisions
from shelfpulse.sources.result_folders import NewestRows
from shelfpulse.storage.scratch import temporary_tables
from shelfpulse.storage.versioned import SnapshotTable

log = logging.getLogger(__name__)

REFRESH_INTERVAL = 30 * SECOND
PLACEHOLDER_BOOK = "No Data"
OK, NO_DATA, FAILED = "ok", "no_data", "failed"

TOP_WORDS_SCHEMA = """
    place int, word string, word_count bigint, window_start timestamp_ntz, window_end timestamp_ntz,
    in_top_10 boolean
"""
LABELLED_POINTS_SCHEMA = """
    book string, window_start timestamp_ntz, avg_sentiment double, sentiment_label string,
    color string
"""


@dataclass(frozen=True)
class RefreshReport:
    """Status, counts and duration of a dashboard refresh."""

    status: str
    rows_loaded: int
    unreadable_files: int
    seconds: float


class Dashboard(ABC):
    """Base class for a dashboard whose two charts share one serving table."""

    def __init__(self, serving_table: SnapshotTable):
        self._served = serving_table

    @abstractmethod
    def _serve(self, results_df: DataFrame) -> int:
        """Overwrite the serving table from ``results_df`` and return the number of data rows served."""

    def refresh(self, latest_results: NewestRows) -> RefreshReport:
        """Rebuild both charts from the latest rows of a result folder."""
        start_time = time.monotonic()
        row_count = self._serve(latest_results.rows)
        report = RefreshReport(
            OK if row_count else NO_DATA,
            row_count,
            latest_results.unreadable_files,
            time.monotonic() - start_time,
        )
        log.info("Refreshed %s: %s", type(self).__name__, report)
        return report

    def try_refresh(self, load_results: Callable[[], NewestRows]) -> RefreshReport:
        """Run one refresh. On failure, log the error instead of raising and serve no data until the next refresh."""
        start_time = time.monotonic()
        try:
            with temporary_tables():
                return self.refresh(load_results())
        except Exception:
            log.exception("Could not refresh %s", type(self).__name__)
        try:
            self._served.clear()
        except Exception:
            log.exception("Could not withdraw the old data of %s", type(self).__name__)
        return RefreshReport(FAILED, 0, 0, time.monotonic() - start_time)


class TrendDashboard(Dashboard):
    """The top-10 and top-100 word lists, served from ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, stop_words: Collection[str] = ()
    ):
        super().__init__(SnapshotTable(spark, path, TOP_WORDS_SCHEMA))
        self._stop_words = stop_words

    def _serve(self, results_df: DataFrame) -> int:
        observation = Observation()
        top_words_df = charts.top_rows(
            revisions.trend_rows(results_df), self._stop_words
        )
        self._served.replace(
            top_words_df.observe(observation, F.count("*").alias("rows"))
        )
        return observation.get["rows"]

    def top_100(self) -> DataFrame:
        """Return the top 100 words for the scatter chart."""
        return self._served.read()

    def top_10(self) -> DataFrame:
        """Return the top 10 words for the bar chart."""
        return self._served.read().where("in_top_10")


class SentimentDashboard(Dashboard):
    """Per-book sentiment time series with the latest window labelled, served from ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(SnapshotTable(spark, path, LABELLED_POINTS_SCHEMA))
        self._spark = spark

    def _serve(self, results_df: DataFrame) -> int:
        points_df = revisions.sentiment_rows(results_df)
        row_count, latest_window_start = points_df.selectExpr(
            "count(*)", "max(window_start)"
        ).first()
        self._served.replace(
            charts.label_window(points_df, latest_window_start)
            if row_count
            else self._placeholder()
        )
        return row_count

    def series(self) -> DataFrame:
        """Return the time series for the line chart, or a single placeholder row if there is no data."""
        return self._served.read()

    def latest(self) -> DataFrame:
        """Return the latest window's rows for the bar chart."""
        return self._served.read().where(F.col("sentiment_label").isNotNull())

    def _placeholder(self) -> DataFrame:
        return self._spark.range(1).select(
            F.lit(PLACEHOLDER_BOOK).alias("book"),
            timestamp_to_ntz(F.current_timestamp()).alias("window_start"),
            F.lit(0.0).alias("avg_sentiment"),
            F.lit(None).cast("string").alias("sentiment_label"),
            F.lit(None).cast("string").alias("color"),
        )
